"""Export named sheets: CSV datasets with a header row, for dashboards and spreadsheets."""

import hashlib
import re
import uuid

from pyspark.sql import DataFrame

from tickloom.sources.store import VersionedDataset, table_writer

ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def sheet_folder_name(sheet_name: str) -> str:
    """Return the sheet name if it is a safe folder name, otherwise a slug with a hash suffix.

    Different sheets never share a folder, even on case-insensitive file systems, and no name allows path
    traversal outside the export folder.
    """
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,99}", sheet_name):
        return sheet_name
    slug = "_".join(re.findall(r"[a-z0-9]+", sheet_name.lower()))[:60] or "sheet"
    return f"{slug}-{hashlib.sha256(sheet_name.encode()).hexdigest()[:20]}"


def overwrite_sheet(df: DataFrame, export_dir: str, sheet_name: str) -> DataFrame:
    """Create or overwrite a sheet, and return a DataFrame that reads the written files.

    Nulls are written as empty fields and empty strings as `""`. Values may contain line breaks, which makes
    the files unsplittable, so the number of rows per file is capped.
    """
    path = VersionedDataset(
        df.sparkSession, f"{export_dir}/{sheet_folder_name(sheet_name)}"
    ).next_path()
    table_writer(df).options(maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).csv(path)
    # The reader converts any value equal to `nullValue` to null, so use a sentinel that is not in the data.
    reader = df.sparkSession.read.options(
        multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.options(**_CSV_OPTIONS).schema(df.schema).csv(path)
