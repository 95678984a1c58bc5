"""Export the log for an external auditor, pseudonymizing every name except the account's."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from trailsift.operators import aliases
from trailsift.operators.indices import restore_empty_index_name
from trailsift.schemas import ARRIVAL_ORDER
from trailsift.sources.documents import write_documents
from trailsift.stores import files
from trailsift.stores.parts import overwriting
from trailsift.stores.scratch import materialize, release

EXPORT_COLUMNS = (
    *ARRIVAL_ORDER,
    "ts",
    "event_id",
    "outcome",
    *aliases.NAME_FIELDS,
    "message",
)


def pseudonymise(
    events: DataFrame, account: str, secret: str, output_dir: str, private_dir: str
) -> DataFrame:
    """Overwrite ``export`` with deduplicated, pseudonymized documents and return it as read back.

    The ``aliases`` lookup table, used to re-identify findings, is written to ``private_dir`` first,
    so an export never exists without it. Neither table contains the secret, but Spark's query
    plans do, so keep the job's event log as private as the aliases.
    """
    spark = events.sparkSession
    shared_uri, private_uri = (
        f"{files.get_qualified_uri(spark, path)}/" for path in (output_dir, private_dir)
    )
    if private_uri.startswith(shared_uri):
        raise ValueError(
            f"the aliases must be kept outside {output_dir}, which is given away"
        )
    if not secret:
        raise ValueError("without a secret, anybody could work out the aliases")

    lines = materialize(aliases.distinct_lines(events), "lines")
    field_values = materialize(aliases.field_values(events), "field-values")
    common_names = materialize(
        aliases.common_names(field_values, account, secret), "common-names"
    )
    known_names = materialize(
        aliases.extract_known_names(field_values, lines, account), "names"
    )
    sensitive_lines = aliases.pseudonymize_lines(
        aliases.find_sensitive_words(lines, known_names), secret
    )
    sensitive_lines = materialize(sensitive_lines, "sensitive")
    words = known_names.union(sensitive_lines.select(explode("says"))).distinct()
    with overwriting(spark, private_dir, "aliases") as path:
        words.withColumn(
            "alias", aliases.pseudonymize_word(col("word"), secret)
        ).write.parquet(path)

    # Duplicates are rare, so deduplicating before the shuffle too would only sort the log twice.
    key = aliases.DOCUMENT_KEY
    documents = events.select(*EXPORT_COLUMNS).repartition(*key).dropDuplicates(key)
    documents = documents.join(
        aliases.build_message_edits(events, sensitive_lines), key, "left"
    )
    export = aliases.pseudonymize_events(
        documents, common_names, account, secret
    ).select(*EXPORT_COLUMNS)
    with overwriting(spark, output_dir, "export") as path:
        write_documents(export, path)
    release(lines, field_values, common_names, known_names, sensitive_lines)
    read_back = spark.read.schema(export.schema).parquet(f"{output_dir}/export")
    return restore_empty_index_name(read_back).select(*EXPORT_COLUMNS)
