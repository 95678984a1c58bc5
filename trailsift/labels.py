"""Static labels for the Russian-language reports."""

# The account and the same-named domain that are audited by default.
DEFAULT_ACCOUNT = "sa"
DEFAULT_DOMAIN = "sa"

# Placeholder for a missing host or user: "unknown".
UNKNOWN = "Неизвестно"

# Headers of the action report: host, user, index, short message, message.
REPORT_HEADERS = ("Хост", "Пользователь", "Индекс", "Короткое сообщение", "Сообщение")
DEFAULT_SHEET = "Data"

# Lines of the host report: title, separator, one line per host, and the total.
HOST_REPORT_TITLE = "Отчет по пользователям %s"
HOST_REPORT_SEPARATOR = "=" * 50
HOST_REPORT_LINE = "Хост: %s, Пользователь: %s"
HOST_REPORT_TOTAL = "Всего найдено уникальных хостов: %d"
