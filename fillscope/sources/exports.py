"""Export the fact table as TSV in the format expected by database bulk loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.expressions import quoted
from fillscope.schemas import FILL_COLUMNS

HEADER = "\t".join(FILL_COLUMNS)

# The format's null marker and escape sequences. Backslashes must be escaped first.
NULL_MARKER = r"\N"
ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def write_fills_tsv(fills: DataFrame, path: str) -> None:
    """Write one line per fill to a new directory, with a header row in each file."""
    formatted_fills = fills.selectExpr(
        *(f"{_as_text(name)} AS {name}" for name in FILL_COLUMNS)
    )
    # The format has no quoting, but the CSV writer requires a quote character. Use one that
    # cannot appear in any field after escaping.
    formatted_fills.write.csv(
        path,
        header=True,
        sep="\t",
        lineSep="\n",
        quote="\r",
        escapeQuotes=False,
        nullValue=NULL_MARKER,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, skipping headers. Data lines start with a number, so none match a header."""
    return (
        spark.read.text(path, lineSep="\n").toDF("line").where(F.col("line") != HEADER)
    )


def _as_text(name: str) -> str:
    if FILL_COLUMNS[name] == "boolean":
        return f"CASE {name} WHEN true THEN 't' WHEN false THEN 'f' END"
    expr = name
    if FILL_COLUMNS[name] == "string":
        for character, escaped in ESCAPES.items():
            expr = f"replace({expr}, {quoted(character)}, {quoted(escaped)})"
    return expr
