"""Stage and bulk load CSV files, where each file's header lists only the columns it contains.

CSV does not distinguish nulls from empty strings, so both load as null. All other values round-trip
exactly.
"""

import csv
import io
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    lit,
    pmod,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from growthmill.operators.frames import union_all
from growthmill.operators.joins import lookup_join
from growthmill.runtime import create_literal_df, materialize, register_module_by_value
from growthmill.sources import files
from growthmill.sources.csv_parts import split_csv_files
from growthmill.sources.delimited import LOSSLESS, PART_BYTES, ROWS_PER_FILE
from growthmill.sources.folders import (
    TaskFileSystem,
    repartition_listing,
    list_files_recursive,
)

# Maximum number of paths passed to a single scan.
FILES_PER_SCAN = 20_000
MAX_HEADER_LENGTH = 1 << 20

MANIFEST_SCHEMA = "object_key string, file_bytes bigint, n_rows bigint"

_MANIFEST_NAME = "_manifest"
_PART_SEPARATOR = "~part-"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_HEADER_SCHEMA = pa.schema(
    {
        "header": pa.list_(pa.string()),
        "line_end": pa.string(),
        "uri": pa.string(),
        "object_key": pa.string(),
        "file_bytes": pa.int64(),
    }
)

logger = logging.getLogger(__name__)

register_module_by_value(__name__)


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def _quote_csv_value(value: Column) -> Column:
    escaped = replace(value.cast("string"), lit('"'), lit('""'))
    return concat_ws("", lit('"'), escaped, lit('"'))


def _group_lines_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str, int, pa.Buffer]]:
    """Yield (file name, header, row count, joined lines) for consecutive rows of the same file."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["name"]).run_ends.to_pylist()]
        ):
            text = pc.binary_join(
                pa.ListArray.from_arrays([start, end], batch["line"]), ""
            )[0]
            name = batch["name"][start].as_py()
            header = batch["header"][start].as_py()
            yield name, header, end - start, text.as_buffer()


def stage_csv(
    df: DataFrame,
    layouts: DataFrame,
    folder: str,
    key: str,
    order_by: str,
    rows_per_part: int = ROWS_PER_FILE,
) -> int:
    """Write one CSV file per ``key`` value to an empty folder and return the number of files.

    ``layouts`` has one row per key with the file's ``staged_name`` (ending in ``.csv``), its
    comma-separated ``column_list`` and its ``n_rows``. Rows are sorted by ``order_by``. A file with
    more than ``rows_per_part`` rows is split into ``<name>~part-<n>.csv`` files, each with a
    header, so that no single task has to write or load all of it. The manifest (see
    ``read_staging_manifest``) is published only after all files are written.
    """
    spark = df.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.list_names(spark, folder) or files.exists(
        spark, f"{folder}/{_MANIFEST_NAME}"
    ):
        raise FileExistsError(f"{folder} already holds files")
    files.make_dir(spark, folder)
    manifest_schema = StructType.fromDDL(MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for (name, header), chunks in groupby(
            _group_lines_by_file(batches), itemgetter(0, 1)
        ):
            with fs.create(f"{folder}/{name}") as stream:
                n_bytes, n_rows = stream.write(header.encode()), 0
                for *_, n_chunk_rows, text in chunks:
                    n_bytes += stream.write(text)
                    n_rows += n_chunk_rows
            yield pa.record_batch([[name], [n_bytes], [n_rows]], manifest_schema.names)

    def build_csv_line(values: dict[str, Column]) -> Column:
        selected_values = (
            when(find_in_set(lit(name), "column_list") > 0, value)
            for name, value in values.items()
        )
        return concat(concat_ws(",", *selected_values), lit("\n"))

    n_parts = ceil(F.col("n_rows") / rows_per_part)
    part_suffix = concat(
        lit(_PART_SEPARATOR), pmod(xxhash64(order_by), n_parts), lit(".csv")
    )
    part_name = when(
        n_parts > 1, regexp_replace("staged_name", r"\.csv\z", part_suffix)
    )
    lines = lookup_join(df, layouts, on=key, how="inner", spread_by=order_by).select(
        coalesce(part_name, "staged_name").alias("name"),
        build_csv_line({column: lit(column) for column in df.columns}).alias("header"),
        build_csv_line(
            {column: _quote_csv_value(F.col(column)) for column in df.columns}
        ).alias("line"),
        F.col(order_by).alias("place"),
    )
    sorted_lines = lines.repartition("name").sortWithinPartitions("name", "place")
    temp_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    sorted_lines.mapInArrow(write_partition, manifest_schema).write.parquet(
        f"{temp_dir}/files"
    )
    files.rename(spark, temp_dir, f"{folder}/{_MANIFEST_NAME}")
    return read_staging_manifest(spark, folder).count()


def read_staging_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path, size and row count of each file that ``stage_csv`` wrote to a folder."""
    if not files.exists(spark, f"{folder}/{_MANIFEST_NAME}"):
        raise FileNotFoundError(f"no staging has finished in {folder}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{_escape_glob(folder)}/{_MANIFEST_NAME}/files"
    )


def _validate_against_manifest(listing: DataFrame, folder: str) -> None:
    columns = "object_key", "file_bytes"
    manifest = read_staging_manifest(listing.sparkSession, folder).select(*columns)
    counts = manifest.union(listing.select(*columns)).groupBy(*columns).count()
    mismatched = (
        counts.where("count = 1").select("object_key").distinct().orderBy("object_key")
    )
    if examples := [name for (name,) in mismatched.take(5)]:
        raise ValueError(
            f"files in {folder} were lost, added or resized, such as {examples}"
        )


def read_header(fs: TaskFileSystem, uri: str, delimiter: str = ",") -> dict:
    """Return a file's ``line_end`` and lower-cased ``header`` (None if the file is empty).

    Quoted column names may contain line breaks. Raises ``csv.Error`` if the header exceeds
    ``MAX_HEADER_LENGTH`` characters.
    """
    lines = []

    def read_lines(stream: io.TextIOWrapper) -> Iterator[str]:
        remaining_chars = MAX_HEADER_LENGTH
        while line := stream.readline(remaining_chars + 1):
            if (remaining_chars := remaining_chars - len(line)) < 0:
                raise csv.Error(f"the header of {uri} does not end")
            lines.append(line)
            yield line

    with io.TextIOWrapper(fs.read(uri), "utf-8-sig", "replace", newline="") as stream:
        names = next(csv.reader(read_lines(stream), delimiter=delimiter), None)
    if names is None:
        return {"header": None, "line_end": "\n"}
    line_end = lines[-1][len(lines[-1].rstrip("\r\n")) :]
    return {
        "header": [name.strip().lower() for name in names],
        "line_end": line_end or "\n",
    }


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem()
    for batch in batches:
        headers = [file | read_header(fs, file["uri"]) for file in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(headers, _HEADER_SCHEMA)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """List each non-empty CSV file with its lower-cased ``header`` and ``line_end``."""
    listing = list_files_recursive(spark, folder).select(
        "uri", "object_key", "file_bytes"
    )
    repartitioned = repartition_listing(listing, listing.count())
    return repartitioned.mapInArrow(
        _read_headers, from_arrow_schema(_HEADER_SCHEMA)
    ).dropna(subset="header")


def _relative_file_path(folder: str) -> Column:
    """Return each row's source file path, relative to a fully qualified folder."""
    depth = len([part for part in folder.split("/") if part])
    relative_path = regexp_replace(
        "_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", ""
    )
    # A plus sign is literal in a URI path, so escape it or url_decode would turn it into a space.
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def map_header_to_columns(
    header: Sequence[str], schema: StructType, sample_path: str
) -> list[Column]:
    """Map each target column to its positional string column (``cell<n>``), or null if missing."""
    target_names = [name.lower() for name in schema.names]
    matched = [name for name in header if name in target_names]
    if not matched or len(set(matched)) < len(matched):
        raise ValueError(
            f"the header of {sample_path} must name target columns, each at most once"
        )
    if unknown := set(header).difference(target_names):
        logger.warning(
            "the target lacks the columns %s of files like %s",
            sorted(unknown),
            sample_path,
        )
    source_columns = {name: F.col(f"cell{index}") for index, name in enumerate(header)}
    return [source_columns.get(name, lit(None)) for name in target_names]


def scan_by_header(
    headers: DataFrame,
    folder: str,
    build_columns: Callable[[Sequence[str], str], Sequence[Column]],
    schema: StructType,
    files_per_scan: int = FILES_PER_SCAN,
    part_bytes: int = PART_BYTES,
    **options: str,
) -> DataFrame:
    """Scan the files in ``headers`` grouped by header, passing ``options`` to Spark's CSV reader.

    ``build_columns`` receives a header and the path of a sample file. It builds the columns of
    ``schema`` from the string columns ``cell0``, ``cell1``, etc. and from ``object_key``, the file
    path relative to ``folder``. Files larger than both ``part_bytes`` and the average input size
    per core are split into parts first.
    """
    spark = headers.sparkSession

    def scan_files(file_group: Sequence[Row], object_key: Column) -> DataFrame:
        header = file_group[0].header
        line_end = file_group[0].line_end
        ddl_fields = [f"cell{index} string" for index in range(len(header))]
        if corrupt_column := options.get("columnNameOfCorruptRecord"):
            ddl_fields.append(f"{corrupt_column} string")
        csv_options = (
            LOSSLESS | {"enforceSchema": "true", "lineSep": line_end} | options
        )
        paths = [_escape_glob(file.uri) for file in file_group]
        df = spark.read.options(**csv_options).csv(paths, ", ".join(ddl_fields))
        columns = build_columns(header, file_group[0].object_key)
        return df.withColumn("object_key", object_key).select(*columns)

    def scan_file_groups(listing: DataFrame, object_key: Column) -> Iterator[DataFrame]:
        exceeds_scan_limit = listing.count() > files_per_scan
        sorted_files = listing.orderBy(_HEADER_SCHEMA.names).toLocalIterator()
        for _, group in groupby(sorted_files, itemgetter("header", "line_end")):
            for df in (
                scan_files(chunk, object_key)
                for chunk in batched(group, files_per_scan)
            ):
                yield materialize(df) if exceeds_scan_limit else df

    headers = materialize(headers).select(_HEADER_SCHEMA.names)
    size = F.col("file_bytes")
    n_bytes, max_bytes = headers.agg(
        zeroifnull(F.sum(size)), zeroifnull(F.max(size))
    ).first()
    threshold = max(part_bytes, n_bytes // spark.sparkContext.defaultParallelism)
    dfs = [create_literal_df(spark, [], schema)]
    dfs += scan_file_groups(
        headers.where(size <= threshold),
        _relative_file_path(files.qualify_path(spark, folder)),
    )
    if max_bytes > threshold:
        parts_dir, parts = split_csv_files(
            headers.where(size > threshold), options.get("sep", ","), part_bytes
        )
        part_path = _relative_file_path(files.qualify_path(spark, parts_dir))
        dfs += scan_file_groups(parts, regexp_replace(part_path, r"/[^/]+\z", ""))
    return union_all(dfs)


def load_staged_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    name_column: str | None = None,
    files_per_scan: int = FILES_PER_SCAN,
    part_bytes: int = PART_BYTES,
    verify: bool = False,
) -> DataFrame:
    """Load all CSV files under a folder into one schema, mapping columns by each file's header.

    Headers are read on the executors, and files with the same header are scanned together. Files
    may come from any tool: compressed or not, with any line ending, and with columns in any order
    or case. Missing columns are null, columns not in the schema are logged and dropped, and empty
    files produce no rows. ``name_column`` is populated with the staged name of each row's file.
    Very large files are split into parts of about ``part_bytes`` and parsed in parallel.

    With ``verify``, the load fails unless file names and sizes match the staging manifest. This
    prevents a partial load after an interrupted staging run or an incomplete copy.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    staged_name = regexp_replace("object_key", rf"{_PART_SEPARATOR}\d+\.csv\z", ".csv")
    extra_columns = [staged_name.alias(name_column)] if name_column else []

    def cast_columns(header: Sequence[str], sample_path: str) -> list[Column]:
        pairs = zip(map_header_to_columns(header, schema, sample_path), schema)
        return [
            *(col.cast(field.dataType).alias(field.name) for col, field in pairs),
            *extra_columns,
        ]

    output_schema = (
        StructType([*schema]).add(name_column, "string") if name_column else schema
    )
    headers = materialize(read_headers(spark, files.qualify_path(spark, folder)))
    if verify:
        _validate_against_manifest(headers, folder)
    return scan_by_header(
        headers, folder, cast_columns, output_schema, files_per_scan, part_bytes
    )
