"""Reader for text files of ``key:json`` lines, the format used by command-line producers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    instr,
    left,
    lit,
    replace,
    split,
    substr,
    substring_index,
    timestamp_millis,
    unix_millis,
    url_decode,
    when,
)

from echopost.session import configure
from echopost.sources import schemas
from echopost.sources.files import UNLIMITED_FILE_AGE, Location

NO_SEPARATOR = "no_separator"


@dataclass(frozen=True)
class KeyedLines:
    """A directory of UTF-8 text files, read as records with a ``file_name`` column.

    Each line is split at the first separator, without trimming. A line with no separator keeps its
    full text as the value and gets a ``reject_reason``. Records use the file's timestamp, and
    ``log_offset`` is the starting byte offset of their file split. They have no partition and are
    assigned an ID only when published. ``file_id`` combines the file's relative path and timestamp.

    Attributes:
        path: The input directory. A stream reads each file only once, so move files in once complete.
        separator: The delimiter between key and value.
        line_end: The line terminator. Defaults to any of LF, CR and CRLF.
        labelled: Whether each file is stored as parts in a ``file=<epoch ms>_<name>`` subdirectory, using
            Spark's partition path escaping. This preserves the name and timestamp across copies and lets
            large files be uploaded in parallel. Otherwise the file's own name and modification time are used.
    """

    path: str
    separator: str = ":"
    line_end: str | None = None
    labelled: bool = False

    def __post_init__(self) -> None:
        if not self.separator:
            raise ValueError("the separator cannot be empty")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files currently in the directory as a batch."""
        return self._records(
            configure(spark).read.text(
                self.path, lineSep=self.line_end, recursiveFileLookup=True
            )
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream files as they arrive in the directory, reading each once."""
        reader = configure(spark).readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return self._records(
            reader.text(self.path, lineSep=self.line_end, recursiveFileLookup=True)
        )

    def _name_and_time(self) -> tuple[Column, Column]:
        if not self.labelled:
            return _percent_decode(col("_metadata.file_name")), col(
                "_metadata.file_modification_time"
            )
        encoded_label = substring_index(
            substring_index("_metadata.file_path", "/file=", -1), "/", 1
        )
        label_parts = split(_percent_decode(_percent_decode(encoded_label)), "_", 2)
        return label_parts[1], timestamp_millis(label_parts[0].cast("bigint"))

    def _records(self, lines: DataFrame) -> DataFrame:
        file_name, file_ts = self._name_and_time()
        root_uri = Location(lines.sparkSession, self.path).uri
        relative_path = replace(
            _percent_decode(col("_metadata.file_path")), lit(f"{root_uri}/")
        )
        line = col("value")
        separator_pos = instr(line, self.separator)
        value = when(
            separator_pos > 0, substr(line, separator_pos + len(self.separator))
        ).otherwise(line)
        return lines.select(
            lit(None).cast("bigint").alias("record_id"),
            lit(None).cast("bigint").alias("partition_no"),
            col("_metadata.file_block_start").alias("log_offset"),
            when(separator_pos > 0, left(line, separator_pos - 1))
            .cast("binary")
            .alias("record_key"),
            value.cast("binary").alias("record_value"),
            file_ts.alias("record_ts"),
            file_ts.alias("arrival_ts"),
            lit(None).cast(schemas.HEADERS).alias("headers"),
            lit(None).cast("int").alias("item_no"),
            file_name.alias("file_name"),
            concat_ws("@", relative_path, unix_millis(file_ts)).alias("file_id"),
            when(separator_pos == 0, NO_SEPARATOR).alias("reject_reason"),
        )


def _percent_decode(path_part: Column) -> Column:
    """Decode a percent-encoded path, treating ``+`` as a literal rather than a space."""
    return url_decode(replace(path_part, lit("+"), lit("%2B")))
