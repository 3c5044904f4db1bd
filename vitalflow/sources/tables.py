"""Table readers, appendable tables and the job work area.

Tables live as Parquet under a data directory, one ``<name>.parquet`` file or
folder each, and are always read with their declared schema. Jobs that write
(refreshes, streams, model stores) work in a shared folder taken from the
session's ``spark.checkpoint.dir``, so that every executor and a restarted
driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid
from hashlib import sha1
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LOAD_ID = "load_id"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its declared schema; a missing table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_named(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), schema)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output, from the session's checkpoint directory.

    In local mode with no checkpoint directory configured, a fresh temporary
    folder is created and registered as the checkpoint directory. A cluster
    session must name one, since machine-local folders are not shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        root = tempfile.mkdtemp(prefix="vitalflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{work_root(spark)}/vitalflow/runs/{label}-{uuid.uuid4().hex[:12]}"


def data_key(data_dir: str) -> str:
    """Short stable name for a data directory, used to keep model stores apart."""
    return sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


class AppendTable:
    """A table made of an optional read-only base snapshot plus loads appended
    by jobs, each load in its own ``load_id=<id>`` partition.

    Writing a load replaces only that partition, so a retried load never
    duplicates rows, and readers can pick out or leave out one load.
    """

    def __init__(self, spark: SparkSession, schema: StructType, own_dir: str, base_path: str | None = None):
        self.spark = spark
        self.schema = schema
        self.own_dir = own_dir.rstrip("/")
        self.base_path = base_path

    def _own(self) -> DataFrame:
        with_load = StructType(self.schema.fields + [StructField(LOAD_ID, StringType(), True)])
        return read_table(self.spark, self.own_dir, with_load)

    def read(self, exclude_load: str | None = None) -> DataFrame:
        """All rows: base snapshot and every appended load (minus one, if given)."""
        own = self._own()
        if exclude_load is not None:
            own = own.filter(F.col(LOAD_ID) != F.lit(exclude_load))
        own = own.select(*self.schema.fieldNames())
        if self.base_path is None:
            return own
        return read_table(self.spark, self.base_path, self.schema).unionByName(own)

    def load(self, load_id: str) -> DataFrame:
        """Rows of one appended load."""
        return self._own().filter(F.col(LOAD_ID) == F.lit(load_id)).select(*self.schema.fieldNames())

    def loads(self) -> DataFrame:
        """Rows of every appended load, without the base snapshot."""
        return self._own().select(*self.schema.fieldNames())

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as load ``load_id``, replacing an earlier attempt of the same load."""
        (df.select(*self.schema.fieldNames())
           .write.mode("overwrite")
           .parquet(f"{self.own_dir}/{LOAD_ID}={load_id}"))


#: Bytes of new files that a streaming query takes on at once, so that a backlog runs in several batches.
BATCH_BYTES = 64 << 30


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Read a Parquet table as a stream: a landing folder whose new files are
    new input, or a single file (read as the only file of its folder). A batch takes files up to a number, if given, or else up to a size."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    folder, _, name = path.rstrip("/").rpartition("/")
    files = [unquote(f) for f in spark.read.schema(schema).parquet(path).inputFiles()]
    if len(files) == 1 and files[0].endswith(f"/{name}") and not files[0].endswith(f"/{name}/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)
