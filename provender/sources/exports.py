"""Read the source system's CSV exports, resolving columns by header name."""

from __future__ import annotations

import csv
import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provender.functions.parsing import parse_as, parse_date_field
from provender.sources.csv_files import READ_OPTIONS, csv_reader
from provender.sources.file_order import (
    FILE_COLUMN,
    number_in_file_order,
    lineage_columns,
    drop_position_columns,
)
from provender.sources.saved import CommitLog
from provender.sources.schemas import (
    DATE,
    SOURCE_SCHEMAS,
    STRING,
    empty_table,
    get_export_name,
    normalize_header_name,
    get_header_aliases,
    table_schema,
)
from provender.toolkit.combine import union_by_name
from provender.toolkit.filesystem import FileSystem, base_name, join
from provender.toolkit.workspace import (
    COMPACT_CODEC,
    run_concurrently,
    get_checkpoint_dir,
)

log = logging.getLogger(__name__)

SAMPLE_SUFFIX = "_sample"
# Session config for additional export date formats, as semicolon-separated Spark patterns.
DATE_FORMATS_SETTING = "spark.provender.dateFormats"

_EXPORT_NAME_PATTERN = re.compile(
    rf"([^.]+?)({SAMPLE_SUFFIX})?(\.csv(\.gz|\.bz2|\.deflate)?)?"
)
_UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_UP_TO_UNCLOSED_QUOTED_FIELD = (
    rf'(?:(?:{_UNCLOSED_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_FIELD}'
)
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_HEAD_BYTES = 128 * 2**10

Header = tuple[str, ...]


class BadExportError(ValueError):
    """Raised when an export cannot be read without losing or fabricating values."""


class MissingColumnError(BadExportError):
    """Raised when the header of ``file`` is missing required ``columns``."""

    def __init__(self, file: str, columns: Sequence[str]):
        super().__init__(
            f"The header of {file} lacks the required {', '.join(columns)}"
        )
        self.file, self.columns = file, list(columns)


def find_exports(spark: SparkSession, directory: str) -> dict[str, str]:
    """Return the export paths in a directory, keyed by table name.

    An export is an optionally compressed ``<name>.csv`` file or a ``<name>`` directory of them.
    The name may be the source system's name for the table, and may end in ``_sample``.
    """
    table_by_export_name = {get_export_name(table): table for table in SOURCE_SCHEMAS}
    fs = FileSystem(spark)
    exports: dict[str, str] = {}
    for path in sorted(fs.children(directory)):
        match = _EXPORT_NAME_PATTERN.fullmatch(base_name(path).lower())
        if not match or not any(
            ".csv" in base_name(f).lower() for f in fs.children(path)
        ):
            continue
        table = table_by_export_name.get(match[1], match[1])
        if table in exports:
            raise ValueError(
                f"Both {exports[table]} and {path} are exports of '{table}'"
            )
        exports[table] = path
    return exports


class CsvExport:
    """Reader for one table's CSV files, whose columns and column order may vary by file.

    Files are parsed once, in splits, and cached in the checkpoint directory until they change.
    A file with quoted line breaks is instead parsed by a single task in multiline mode: up front
    if one is found at the start of the file, or as a fallback if the line-based scan detects one.

    ``strict`` fails on a record with too few or too many fields instead of parsing permissively.
    ``date_formats`` are tried before the built-in formats, and default to ``DATE_FORMATS_SETTING``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        strict: bool = False,
        date_formats: Sequence[str] = (),
    ):
        self._spark, self._strict = spark, strict
        configured_formats = filter(
            None, spark.conf.get(DATE_FORMATS_SETTING, "").split(";")
        )
        self._date_formats = list(date_formats or configured_formats)
        self._store = FileSystem(spark)
        self._listing = self._store.files(path)
        paths = [file.path for file in self._listing]
        # Spark would apply a single header to all files, so group the files by header line.
        self._files: dict[str, list[str]] = defaultdict(list)
        for file, header_line in zip(
            paths, run_concurrently(spark, self._store.first_line, paths)
        ):
            if header_line and re.fullmatch(_UP_TO_UNCLOSED_QUOTED_FIELD, header_line):
                raise BadExportError(f"The header of {file} ends within quotes")
            if header_line:
                self._files[header_line].append(file)

    def text_schema(self) -> StructType:
        """Infer an all-string schema from all headers, for a table without a declared schema."""
        names = {
            normalize_header_name(name): name.strip()
            for line in self._files
            for name in _parse_header(line)
        }
        return table_schema(**{name: STRING for name in names.values() if name})

    def require(self, columns: Sequence[str]) -> None:
        """Raise ``MissingColumnError`` unless every file's header contains all ``columns``."""
        for line, files in self._files.items():
            if missing := [
                name
                for name in columns
                if _find_column_index(name, _parse_header(line)) is None
            ]:
                raise MissingColumnError(files[0], missing)

    def read(self, schema: StructType) -> DataFrame:
        """Read the rows cast to ``schema``. Missing columns and unparseable values become null.

        Strings are kept exactly as exported. ``row_no`` is generated unless all files provide it.
        """
        return self.read_with_flags(schema).drop("_unreadable")

    def read_with_flags(self, schema: StructType) -> DataFrame:
        """Read the rows with an ``_unreadable`` bitmask. Bit n marks a parse error in column n."""
        if not self._files:
            return empty_table(self._spark, schema).withColumn("_unreadable", F.lit(0))
        df = self._records(schema)
        if self._strict and (
            corrupt_row := df.filter(F.isnotnull(_CORRUPT_RECORD_COLUMN)).first()
        ):
            raise BadExportError(
                f"A record of {unquote(corrupt_row[FILE_COLUMN])} doesn't fit its header: {corrupt_row[_CORRUPT_RECORD_COLUMN]}"
            )
        df = number_in_file_order(df, "row_no") if self._lacks_row_no(schema) else df
        return df.drop(
            *(name for name in df.columns[len(schema) :] if name != "_unreadable")
        )

    def _lacks_row_no(self, schema: StructType) -> bool:
        return "row_no" in schema.names and any(
            _find_column_index("row_no", _parse_header(line)) is None
            for line in self._files
        )

    def _records(self, schema: StructType) -> DataFrame:
        """Parse all files into typed records, using multiline mode only for quoted line breaks."""
        paths = [file for files in self._files.values() for file in files]
        multiline_paths = set(
            compress(paths, run_concurrently(self._spark, self._breaks_early, paths))
        )
        splittable_files = defaultdict(list)
        multiline_files = defaultdict(list)
        for line, files in self._files.items():
            for file in files:
                (multiline_files if file in multiline_paths else splittable_files)[
                    line
                ].append(file)
        dfs = []
        if splittable_files:
            df = self._parse(splittable_files, schema, whole_files=False)
            headers = list(self._files)
            files_to_reparse = sorted(
                df.filter("_open").select("_header", FILE_COLUMN).distinct().collect()
            )
            for header_index, uri in files_to_reparse:
                multiline_files[headers[header_index]].append(unquote(uri))
            is_splittable = ~F.col(FILE_COLUMN).isin(
                [uri for _, uri in files_to_reparse]
            )
            dfs.append(df.filter(is_splittable) if files_to_reparse else df)
        if multiline_files:
            dfs.append(self._parse(multiline_files, schema, whole_files=True))
        return union_by_name(*dfs)

    def _breaks_early(self, file: str) -> bool:
        """Return whether any complete line at the start of a file ends inside a quoted field."""
        head = self._store.head(file, _HEAD_BYTES).decode("utf-8-sig", errors="replace")
        lines = re.split(r"[\r\n]", head)[:-1]
        return any(
            '"' in line and re.fullmatch(_UP_TO_UNCLOSED_QUOTED_FIELD, line)
            for line in lines
        )

    def _parse(
        self, files: dict[str, list[str]], schema: StructType, whole_files: bool
    ) -> DataFrame:
        """Parse files into typed records, reusing an earlier run's Parquet cache if it exists."""
        scan = self._scan_records if whole_files else self._scan_lines
        df = union_by_name(
            *(self._typed(scan(line, files[line]), line, schema) for line in files)
        )
        if not self._lacks_row_no(schema):
            df = drop_position_columns(df)
            if whole_files:
                df = df.withColumn(
                    FILE_COLUMN,
                    F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), F.col(FILE_COLUMN)),
                )
        cache_key = repr(
            (self._listing, dict(files), df.schema, self._date_formats, whole_files)
        )
        cache_name = f"export-{hashlib.sha256(cache_key.encode()).hexdigest()}"
        commit_log = CommitLog(
            self._spark, join(get_checkpoint_dir(self._spark), "provender", cache_name)
        )
        cached_paths = (
            commit.path
            for commit in commit_log.commits()
            if self._store.exists(commit.path)
        )
        if not (cache_dir := next(cached_paths, None)):
            with commit_log.commit(0, "parsed") as cache_dir:
                df.write.parquet(cache_dir, compression=COMPACT_CODEC)
        return self._spark.read.schema(df.schema).parquet(cache_dir)

    def _scan_lines(self, header_line: str, files: Sequence[str]) -> DataFrame:
        """Parse each line as one record and flag lines that end inside a quoted field."""
        line = F.col("value")
        lines_df = self._spark.read.text([_escape_glob(file) for file in files])
        return lines_df.filter((F.trim(line) != "") & (line != header_line)).select(
            F.from_csv(
                line, _build_positional_schema(header_line).toDDL(), READ_OPTIONS
            ).alias("_fields"),
            (
                line.contains('"') & line.rlike(rf"\A{_UP_TO_UNCLOSED_QUOTED_FIELD}\z")
            ).alias("_open"),
            *lineage_columns(),
        )

    def _scan_records(self, header_line: str, files: Sequence[str]) -> DataFrame:
        reader = csv_reader(self._spark, _build_positional_schema(header_line))
        raw_df = reader.csv([_escape_glob(file) for file in files], multiLine=True)
        fields = F.struct(*raw_df.columns).alias("_fields")
        return raw_df.select(fields, F.lit(False).alias("_open"), *lineage_columns())

    def _typed(
        self, raw_df: DataFrame, header_line: str, schema: StructType
    ) -> DataFrame:
        positions = [
            _find_column_index(name, _parse_header(header_line))
            for name in schema.names
        ]
        missing = {
            name for name, position in zip(schema.names, positions) if position is None
        } - {"row_no"}
        if missing:
            file = self._files[header_line][0]
            log.info(
                "The header of %s lacks %s, which will be null", file, sorted(missing)
            )
        typed_columns = []
        error_flags = [F.lit(0).cast("long")]
        for bit, (field, position) in enumerate(zip(schema, positions)):
            raw_value = (
                F.lit(None).cast(STRING)
                if position is None
                else F.col(f"_fields.c{position}")
            )
            if field.dataType == STRING:
                typed_columns.append(raw_value.alias(field.name))
                continue
            is_date = field.dataType == DATE
            value = (
                parse_date_field(raw_value, self._date_formats)
                if is_date
                else parse_as(raw_value, field.dataType)
            )
            typed_columns.append(value.alias(field.name))
            error_flags.append(
                F.when(F.isnull(field.name) & (raw_value != ""), 1 << bit).otherwise(0)
            )
        header_index = F.lit(list(self._files).index(header_line)).alias("_header")
        return (
            raw_df.select(
                *typed_columns, "*", header_index, f"_fields.{_CORRUPT_RECORD_COLUMN}"
            )
            .withColumn("_unreadable", sum(error_flags))
            .drop("_fields")
        )


def has_parse_error(schema: StructType, column: str) -> Column:
    """Return whether ``column`` failed to parse in a row from ``read_with_flags``."""
    return F.bit_get("_unreadable", F.lit(schema.names.index(column))) == 1


def _parse_header(line: str) -> Header:
    return tuple(next(csv.reader([line])))


def _build_positional_schema(header_line: str) -> StructType:
    """Build a string column per position, plus a corrupt record column for wrong field counts."""
    names = [f"c{position}" for position in range(len(_parse_header(header_line)))]
    return table_schema(**dict.fromkeys([*names, _CORRUPT_RECORD_COLUMN], STRING))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _find_column_index(column: str, header: Header) -> int | None:
    normalized_names = [normalize_header_name(name) for name in header]
    return next(
        (
            normalized_names.index(alias)
            for alias in get_header_aliases(column)
            if alias in normalized_names
        ),
        None,
    )
