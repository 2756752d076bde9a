"""List, read and write directories of many small, individually named files on the executors.

Spark's readers skip files that are empty or start with "_" or ".". Its writers generate their own
file names and commit directories sequentially in a single thread. This module uses Arrow file
systems instead. All operations are idempotent.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from risecast.sources.files import Folder
from risecast.sources.scratch import materialize, distribute_package
from risecast.sources.tables import overwrite_writer, create_small_df

# Top-level marker file indicating that the names in a directory are percent-escaped.
ESCAPE_MARKER_FILE = "_ESCAPED"
# Characters that Spark and Hive escape in partition names.
UNSAFE_NAME_CHARS = re.compile(r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]""")
FILES_SCHEMA = pa.schema([("path", pa.string()), ("content", pa.string())])
BATCH_BYTES = 16 << 20

FileRecord = tuple[str, str]


@dataclass(frozen=True)
class _Root:
    """A root directory that executors access through an Arrow file system."""

    store: str
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "_Root":
        fs_uri, absolute_path = Folder(spark, path).resolved()
        return cls(re.sub("^s3a:", "s3:", fs_uri), absolute_path)

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.store)

    @property
    def files(self) -> fs.FileSystem:
        return self._opened[0]

    def locate(self, name: str) -> str:
        return f"{self._opened[1].rstrip('/')}{self.path}/{name}"

    def walk(self, entry: str) -> list[str]:
        """Recursively list the files at or under an entry, excluding Hadoop checksum files."""
        if self.files.get_file_info(self.locate(entry)).is_file:
            return [entry]
        file_infos = self.files.get_file_info(
            fs.FileSelector(self.locate(entry), recursive=True)
        )
        return _exclude_checksum_files(
            info.path.removeprefix(self.locate(""))
            for info in file_infos
            if info.is_file
        )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Load all files under a directory into a scratch table of relative ``path`` and ``content``."""
    return materialize(open_files(spark, path), "files")


def unescape_name(spark: SparkSession, path: str, name: Column) -> Column:
    """Decode a percent-escaped name. Only directories written by this module use escaping."""
    if not Folder(spark, path).has(ESCAPE_MARKER_FILE):
        return name
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def to_json_array_fragments(elements: DataFrame) -> DataFrame:
    """Add array brackets and commas to rows of ``code``, ``place`` and JSON ``text``.

    This lets an array be streamed to its file without building it as a single value. A row with
    null place and text adds no element, and yields ``[]`` if it is the code's only row.
    """
    window = Window.partitionBy("code").orderBy("place")
    prefix = F.when(F.lag("code").over(window).isNull(), "[")
    separator = F.when(F.lag("text").over(window).isNotNull(), ",")
    suffix = F.when(F.lead("code").over(window).isNull(), "]")
    return elements.withColumn(
        "text", F.concat_ws("", prefix, separator, "text", suffix)
    )


def replace_code_files(
    fragments: DataFrame, path: str, all_codes: DataFrame | None = None
) -> None:
    """Overwrite ``path`` with one ``code=CODE/CODE.json`` per code: ``text`` ordered by ``place``.

    Codes in ``all_codes`` that have no fragments are written as ``[]``.
    """
    empty_df = create_small_df(fragments.sparkSession, [], "code string, text string")
    writer = overwrite_writer(empty_df).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy("code").text(path)
    written_codes = _write_by_code(fragments, path, _code_file_path)
    if all_codes is not None:
        missing_codes = all_codes.distinct().join(written_codes, "code", "left_anti")
        empty_arrays = missing_codes.withColumns(
            {"place": F.lit(0), "text": F.lit("[]")}
        )
        _write_by_code(empty_arrays, path, _code_file_path)


def write_named_files(fragments: DataFrame, path: str) -> None:
    """Write each code's fragments to ``CODE.json`` directly under ``path``, keeping other files."""
    _write_by_code(fragments, path, _file_name)


def _write_by_code(
    fragments: DataFrame, path: str, path_for_code: Callable[[str], str]
) -> DataFrame:
    """Stream each code's fragments to its file, and return the codes written.

    All fragments of a code must be in the same partition. Each file is written to a staging path
    and then moved into place, so a failed task leaves no partial output.
    """
    spark = fragments.sparkSession
    staging_dir = f"_drafts-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.make_temporary(staging_dir)
    root = _Root.of(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging_path = root.locate(f"{staging_dir}/{uuid.uuid4().hex}")
        codes = []
        for code, chunks in groupby(_concat_text_by_code(batches), itemgetter(0)):
            with root.files.open_output_stream(staging_path) as stream:
                for _, text in chunks:
                    stream.write(text.as_buffer())
            target_path = root.locate(path_for_code(code))
            root.files.create_dir(posixpath.dirname(target_path))
            root.files.move(staging_path, target_path)
            codes.append(code)
        yield pa.record_batch({"code": pa.array(codes, pa.string())})

    distribute_package(spark)
    _write_escape_marker(root)
    sorted_df = fragments.filter(F.col("code") != "").sortWithinPartitions(
        "code", "place"
    )
    try:
        return materialize(
            sorted_df["code", "text"].mapInArrow(write_partition, "code string"),
            "written",
        )
    finally:
        folder.remove(staging_dir)


def _concat_text_by_code(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.StringScalar]]:
    """Yield the ``code`` and concatenated ``text`` of consecutive same-code rows in each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["code"])
        texts = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
        concatenated = pc.binary_join(texts, pa.scalar("", batch["text"].type))
        yield from zip(runs.values.to_pylist(), concatenated)


def open_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the same rows as ``read_files`` without materializing them, for single-pass use.

    A single task lists the top-level entries, which are then distributed across tasks to be read.
    """
    root = _Root.of(spark, path)

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_infos = root.files.get_file_info(fs.FileSelector(root.locate("")))
        names = _exclude_checksum_files(info.base_name for info in file_infos)
        return _to_record_batches(
            (name, "") for name in names if name != ESCAPE_MARKER_FILE
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch["path"].to_pylist())
        return _to_record_batches(
            file for entry in entries for file in _read(root, entry)
        )

    distribute_package(spark)
    schema = "path string, content string"
    parallelism = spark.sparkContext.defaultParallelism
    top_level_entries = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, schema
    )
    return top_level_entries.repartition(parallelism, "path").mapInArrow(
        read_partition, schema
    )


def _read(root: _Root, entry: str) -> Iterator[FileRecord]:
    for name in root.walk(entry):
        with root.files.open_input_stream(
            root.locate(name), compression=None
        ) as stream:
            yield name, stream.read().decode(errors="replace")


def _write_escape_marker(root: _Root) -> None:
    with root.files.open_output_stream(root.locate(ESCAPE_MARKER_FILE)) as stream:
        stream.write(b"true")


def _code_file_path(code: str) -> str:
    return f"code={UNSAFE_NAME_CHARS.sub(_percent_escape, code)}/{_file_name(code)}"


def _file_name(code: str) -> str:
    """Build a code's file name, also escaping a leading "_" or "." so Spark does not skip it."""
    return (
        re.sub(r"^[._]", _percent_escape, UNSAFE_NAME_CHARS.sub(_percent_escape, code))
        + ".json"
    )


def _percent_escape(sign: re.Match) -> str:
    return f"%{ord(sign[0]):02X}"


def _checksum_path(name: str) -> str:
    parent_dir, base_name = posixpath.split(name)
    return posixpath.join(parent_dir, f".{base_name}.crc")


def _exclude_checksum_files(names: Iterable[str]) -> list[str]:
    unique_names = set(names)
    return sorted(unique_names.difference(map(_checksum_path, unique_names)))


def _to_record_batches(files: Iterable[FileRecord]) -> Iterator[pa.RecordBatch]:
    rows, buffered_size = [], 0
    for path, content in files:
        rows.append({"path": path, "content": content})
        buffered_size += len(path) + len(content)
        if buffered_size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, FILES_SCHEMA)
            rows, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(rows, FILES_SCHEMA)
