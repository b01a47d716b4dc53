"""File formats and read/write options for published tables."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)


# Updates rewrite whole folders and releases are retained until they expire, so compression savings add up.
PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})

# Escape quotes by doubling them and keep whitespace. An explicit line separator preserves carriage returns.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# CSV that round-trips losslessly: null is written as an empty field and an empty string as "".
CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable, so cap the number of records per file.
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": 2_000_000},
    # The reader parses any value equal to `nullValue` as null, even when quoted. Use a random
    # sentinel that appears in no file, so that only empty fields become null.
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV)}
