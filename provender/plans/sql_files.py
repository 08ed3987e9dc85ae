"""Run SQL files against the loaded tables and save each full result set."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from provender.sources.csv_files import read_csv, write_csv
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import save_table

# Bundled analysis queries, which can be run as is or copied and customized.
ANALYSIS_FILES = tuple(
    map(str, sorted((Path(__file__).parents[1] / "analyses/sql").glob("*.sql")))
)

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])++", re.DOTALL)
_ONLY_COMMENTS = re.compile(rf"(?:{_COMMENT}|\s)*+", re.DOTALL)
_NAME_DIRECTIVE = re.compile(r"^\s*--\s*name:\s*(\w+)", re.MULTILINE)


class StatementError(RuntimeError):
    """Raised when a statement fails. The message includes the file and position."""


@dataclass(frozen=True)
class Statement:
    """A SQL statement and its source location. A leading ``-- name: x`` comment names its result."""

    file: str
    file_no: int
    statement_no: int
    line_no: int
    name: str
    text: str


@dataclass(frozen=True)
class StatementResult:
    """The path, schema and format of a statement's saved result."""

    statement: Statement
    path: str
    schema: StructType
    is_csv: bool

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the saved result."""
        if self.is_csv:
            return read_csv(spark, self.path, self.schema)
        return spark.read.schema(self.schema).parquet(self.path)


def read_statements(files: Iterable[str]) -> Iterator[Statement]:
    """Split local SQL files into statements, ignoring semicolons inside comments or quotes."""
    for file_no, file in enumerate(map(Path, files), start=1):
        content = file.read_text(encoding="utf-8-sig")
        statement_no = 0
        for match in _STATEMENT.finditer(content):
            preamble = _ONLY_COMMENTS.match(match[0])[0]
            if preamble != match[0]:
                statement_no += 1
                line_no = 1 + content.count("\n", 0, match.start() + len(preamble))
                name = (
                    directive[1]
                    if (directive := _NAME_DIRECTIVE.search(preamble))
                    else f"{file.stem}_{statement_no}"
                )
                yield Statement(
                    str(file), file_no, statement_no, line_no, name, match[0]
                )


def run_sql_files(
    spark: SparkSession, files: Iterable[str], output_dir: str, as_csv: bool = False
) -> list[StatementResult]:
    """Run all statements in order and write each result to ``<output_dir>/<name>``.

    Results are written as Parquet, or as CSV with a header, and overwrite earlier results. Statements
    that return no columns, such as ``CREATE VIEW``, write nothing. The run stops at the first failure.
    """
    return run_statements(spark, list(read_statements(files)), output_dir, as_csv)


def run_statements(
    spark: SparkSession,
    statements: list[Statement],
    output_dir: str,
    as_csv: bool = False,
) -> list[StatementResult]:
    """Run already parsed statements. See ``run_sql_files`` for details."""
    if duplicate_names := [
        name for name, n in Counter(s.name for s in statements).items() if n > 1
    ]:
        raise StatementError(
            f"More than one statement is named {', '.join(duplicate_names)}"
        )
    results = []
    for statement in statements:
        try:
            df = spark.sql(statement.text)
            if df.columns:
                df, path = df.toDF(*_deduplicate_column_names(df.columns)), join(
                    output_dir, statement.name
                )
                (write_csv if as_csv else save_table)(df, path)
                results.append(StatementResult(statement, path, df.schema, as_csv))
        except (PySparkException, Py4JJavaError) as error:
            location = f"statement {statement.statement_no}, line {statement.line_no}"
            raise StatementError(f"{statement.file}, {location}: {error}") from error
    return results


def _deduplicate_column_names(names: list[str]) -> Iterator[str]:
    """Add a numeric suffix to repeated column names, since output files require unique names."""
    seen = Counter()
    for name in names:
        seen[name.lower()] += 1
        yield name if seen[name.lower()] == 1 else f"{name}_{seen[name.lower()]}"
