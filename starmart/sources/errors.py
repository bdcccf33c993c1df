"""Errors that indicate an unreadable table, for jobs that report them and continue."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class UnreadableDatasetError(Exception):
    """Raised when a dataset is missing or does not contain a table."""


READ_ERRORS = (UnreadableDatasetError, PySparkException, Py4JJavaError)

# Spark error classes caused by the input files rather than the cluster.
_DATA_ERROR_CLASSES = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "PATH_NOT_FOUND",
)


def is_data_error(error: Exception) -> bool:
    """Whether the data is at fault. A cancelled job or lost executors must not make a sound table look broken."""
    return isinstance(error, UnreadableDatasetError) or any(
        error_class in str(error) for error_class in _DATA_ERROR_CLASSES
    )


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
