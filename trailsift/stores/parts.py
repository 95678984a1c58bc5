"""Directories of numbered parts, the storage layout for all state persisted between runs."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trailsift.stores import files

_BASE_MARKER = "_REPLACES_EARLIER"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def split_path(path: str) -> tuple[str, str]:
    parent, slash, name = path.rstrip("/").rpartition("/")
    return parent if slash else ".", name


@contextmanager
def staging(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused staging path inside ``folder`` that is hidden from its readers."""
    with files.temporary_folder(
        spark, f"{folder}/_staging-{uuid4().hex}"
    ) as staging_dir:
        yield f"{staging_dir}/part"


class OutputReplacer:
    """Replaces the output at ``path``, or its ``children``, with staged directories.

    A rename cannot swap two directories, so the old one is first backed up to
    ``_replacing_<name>`` and then archived as ``_earlier_<name>=<n>``. Readers see the old
    directory, the new one or briefly neither, but never a mix. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str, children: bool = False):
        parent, name = split_path(path)
        self._spark = spark
        self._folder = path if children else parent
        self._aside = f"{parent}/_replacing_{name}"
        self._earlier = get_version_history(spark, path)

    def put(self, staged_paths: Mapping[str, str]) -> None:
        """Move each staged directory into place, given a mapping of target name to staged path."""
        spark = self._spark
        self.settle()
        try:
            for name, source in staged_paths.items():
                if files.exists(spark, target := f"{self._folder}/{name}"):
                    files.make_dir(spark, self._aside)
                    files.rename(spark, target, f"{self._aside}/{name}")
                files.rename(spark, source, target)
        finally:
            self.settle()

    def settle(self) -> None:
        """Restore backups whose replacement was never committed, and archive the rest."""
        spark, replaced = self._spark, False
        for name in files.list_child_names(spark, self._aside):
            if files.exists(spark, f"{self._folder}/{name}"):
                replaced = True
            else:
                files.rename(spark, f"{self._aside}/{name}", f"{self._folder}/{name}")
        if replaced:
            files.rename(
                spark, self._aside, self._earlier.path_of(self._earlier.next_number())
            )


@contextmanager
def overwriting(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path that replaces ``<folder>/<name>`` if the block succeeds.

    Unlike Spark's overwrite mode, which deletes first, a failed write leaves the old output intact.
    """
    with staging(spark, folder) as staged:
        yield staged
        OutputReplacer(spark, f"{folder}/{name}").put({name: staged})


@contextmanager
def replacing_children(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path whose partitions replace the matching ones in ``folder`` on success."""
    with staging(spark, folder) as staged:
        yield staged
        names = (name for name in files.list_child_names(spark, staged) if "=" in name)
        OutputReplacer(spark, folder, children=True).put(
            {name: f"{staged}/{name}" for name in names}
        )


@dataclass(frozen=True)
class PartStore:
    """A store of immutable, atomically committed ``<label>=<number>`` subdirectories.

    A part is written to a hidden staging path and committed with a single rename, so a job can
    safely stop at any point. A base part replaces the whole directory. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    label: str

    def path_of(self, part_no: int) -> str:
        return f"{self.path}/{self.label}={part_no:06d}"

    def _restore(self) -> None:
        if not files.exists(self.spark, self.path):
            OutputReplacer(self.spark, self.path).settle()

    def __contains__(self, part_no: int) -> bool:
        self._restore()
        return files.exists(self.spark, self.path_of(part_no))

    def numbers(self) -> list[int]:
        self._restore()
        prefix = f"{self.label}="
        names = files.list_child_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def is_base(self, part_no: int) -> bool:
        return files.exists(self.spark, f"{self.path_of(part_no)}/{_BASE_MARKER}")

    @contextmanager
    def publishing(self, part_no: int, base: bool = False) -> Iterator[str]:
        """Yield a staging path that is committed as part ``part_no`` if the block succeeds."""
        self._restore()
        if base:
            with overwriting(self.spark, *split_path(self.path)) as staged_root:
                yield (
                    staged := PartStore(self.spark, staged_root, self.label).path_of(
                        part_no
                    )
                )
                files.touch(self.spark, f"{staged}/{_BASE_MARKER}")
        else:
            with staging(self.spark, self.path) as staged:
                yield staged
                files.rename(self.spark, staged, self.path_of(part_no))

    def read_parquet(
        self, schema: str, part_nos: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given parts (default: all), with the part number in the ``label`` column."""
        schema = f"{schema}, {self.label} int"
        part_nos = self.numbers() if part_nos is None else part_nos
        if not part_nos:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.path_of, part_nos))


def get_version_history(spark: SparkSession, path: str) -> PartStore:
    """Return the store of sibling directories that archive an output's replaced data."""
    parent, name = split_path(path)
    return PartStore(spark, parent, f"_earlier_{name}")


def publish_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next ``version`` of a Parquet table and read it back."""
    versions = PartStore(df.sparkSession, path, "version")
    version_no = versions.next_number()
    with versions.publishing(version_no, base=True) as staged:
        df.write.parquet(staged)
    return df.sparkSession.read.schema(df.schema).parquet(versions.path_of(version_no))
