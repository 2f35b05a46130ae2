"""Analytics over application logs on Apache Spark."""

from logsluice.settings import DEFAULT_PATTERN, STANDARD, SettingError, Settings

__all__ = ["DEFAULT_PATTERN", "STANDARD", "SettingError", "Settings"]
