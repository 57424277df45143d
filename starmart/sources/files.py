"""File sources: the product catalogue CSV, column-keyed JSON sale-time files,
and tables extracted from card documents."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType, StructField, StructType

from starmart.schemas import RAW_SCHEMAS
from starmart.session import ship_python_code

c = F.col

# Texts the catalogue export writes for a missing value.
NULL_TOKENS = ["", "NULL", "null", "N/A", "NA", "NaN", "nan"]


def relative_path(path_col: Column, root: str) -> Column:
    """A file path relative to ``root`` (scheme and root prefix removed)."""
    bare = root.rstrip("/")
    bare = bare[len("file:"):] if bare.startswith("file:") else bare
    return F.regexp_replace(path_col, r"\A(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + re.escape(bare.lstrip("/")) + "/", "")


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """The product catalogue from UTF-8 CSV files under ``path``, with a declared schema.

    The header's blank first name becomes ``unnamed_0``; quoted fields may
    hold commas, doubled quotes and newlines; empty fields and the export's
    null tokens read as null.  A missing path fails the read.
    """
    schema = RAW_SCHEMAS["products"]
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(
        *[
            c(f.name) if not isinstance(f.dataType, StringType)
            else F.when(~c(f.name).isin(NULL_TOKENS), c(f.name)).alias(f.name)
            for f in schema.fields
        ]
    )


SALE_TIME_FIELDS = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]


def read_column_keyed_json(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Rows from JSON files that each hold one object mapping column name to
    ``{row_key: value}``.

    Each file is parsed whole in one task and turned into rows inside that
    task (no shuffle): the row keys are the union of the keys of all
    columns, and a key missing from a column gives null.  Each column is matched
    to the row keys as a whole, since looking up one key at a time would search
    the column anew for every row.  Output columns: ``source_file`` (path relative
    to ``root``), ``row_key`` and ``columns``.
    """
    columns = columns or SALE_TIME_FIELDS
    files = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .text(root)
        .select(relative_path(c("_metadata.file_path"), root).alias("source_file"), "value")
    )
    doc = F.from_json(c("value"), MapType(StringType(), MapType(StringType(), StringType())))
    parsed = files.select("source_file", doc.alias("doc"))
    keys = F.array_distinct(F.flatten(F.transform(F.map_values(c("doc")), lambda m: F.map_keys(m))))
    keyed = parsed.select("source_file", "doc", F.map_from_arrays(keys, keys).alias("row_keys"))
    empty = F.create_map().cast("map<string,string>")

    def in_key_order(column: str) -> Column:
        zipped = F.map_zip_with("row_keys", F.coalesce(c("doc")[column], empty), lambda key, _, value: value)
        return F.map_values(zipped).alias(column)

    return keyed.select("source_file", F.inline(F.arrays_zip(F.map_keys("row_keys").alias("row_key"), *[in_key_order(x) for x in columns])))


# A page table extractor: document path and bytes in, rows of
# (page from 1, row_on_page from 0, list of cell texts) out.
Extractor = Callable[[str, bytes], Iterable[tuple[int, int, list]]]


def text_page_tables(path: str, content: bytes) -> Iterable[tuple[int, int, list]]:
    """Extract tables from a text rendering of a document.

    Pages are separated by form feeds, rows by newlines and cells by tabs; an
    empty cell stands for a missing value.
    """
    text = content.decode("utf-8")
    for page_no, page in enumerate(text.split("\f"), start=1):
        lines = page.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for row_no, line in enumerate(lines):
            yield page_no, row_no, [cell if cell != "" else None for cell in line.split("\t")]


# Table rows a task turns into one output batch.
ROWS_AT_ONCE = 10_000

CARD_CELLS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]


def read_document_tables(
    spark: SparkSession,
    root: str,
    extractor: Extractor = text_page_tables,
    cells: list[str] | None = None,
    glob: str = "*",
) -> DataFrame:
    """Table rows from every page of every document under ``root``, in parallel.

    Documents are spread over tasks as binary files; each task runs the
    extractor over its documents (vectorised output through Arrow).  All
    pages are read, repeated header rows included.  An extractor error or a row
    with more cells than declared fails the job rather than losing data.
    """
    cells = cells or CARD_CELLS
    ship_python_code()
    out_schema = StructType(
        [StructField("doc_path", StringType()), StructField("page", IntegerType()), StructField("row_on_page", IntegerType())]
        + [StructField(x, StringType()) for x in cells]
    )
    docs = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
        .select(relative_path(c("path"), root).alias("doc_path"), "content")
    )

    def extract(batches):
        for pdf in batches:
            for doc_path, content in zip(pdf["doc_path"], pdf["content"]):
                rows = iter(extractor(doc_path, bytes(content)))
                while chunk := list(islice(rows, ROWS_AT_ONCE)):
                    yield as_frame(doc_path, chunk)

    def as_frame(doc_path, chunk):
        padded = []
        for page, row, values in chunk:
            if len(values) > len(cells):
                raise ValueError(f"{doc_path}, page {page}, row {row}: {len(values)} cells, {len(cells)} expected")
            padded.append([doc_path, page, row, *values, *[None] * (len(cells) - len(values))])
        return pd.DataFrame(padded, columns=[f.name for f in out_schema.fields]).astype({"page": "int32", "row_on_page": "int32"})

    return docs.mapInPandas(extract, out_schema)
