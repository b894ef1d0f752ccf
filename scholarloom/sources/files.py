"""File system helpers built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Each partition of a file listing is serialised with its task, so limit it to about 1 MB.
_LISTED_FILES_PER_TASK = 4000


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    (fs, path), (_, new_path) = resolve_hadoop_path(
        spark, location
    ), resolve_hadoop_path(spark, new_location)
    if not fs.rename(path, new_path):
        raise OSError(f"cannot rename {location} to {new_location}")


def count_listed_files(scan: DataFrame) -> int:
    """Count the files in a scan's file index, including empty files."""
    return _get_file_statuses(scan).size()


def get_listed_paths(scan: DataFrame) -> DataFrame:
    """Return the ``path`` and ``length`` of every file in a scan's file index, including empty files.

    No files are accessed, and the listing is neither collected into Python nor embedded in the query plan.
    """
    spark = scan.sparkSession
    statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        _get_file_statuses(scan)
    )
    status_rdd = spark.sparkContext._jsc.parallelize(
        statuses, len(statuses) // _LISTED_FILES_PER_TASK + 1
    )
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    uri_encoder = _build_encoder(spark, "java.net.URI", toString=encoders.STRING())
    path_encoder = _build_encoder(spark, "org.apache.hadoop.fs.Path", toUri=uri_encoder)
    status_encoder = _build_encoder(
        spark,
        "org.apache.hadoop.fs.FileStatus",
        getPath=path_encoder,
        getLen=encoders.scalaLong(),
    )
    status_df = DataFrame(
        spark._jsparkSession.createDataset(status_rdd.rdd(), status_encoder).toDF(),
        spark,
    )
    return status_df.select("getPath.toUri.toString", "getLen").toDF("path", "length")


def _get_file_statuses(scan: DataFrame) -> JavaObject:
    """Return the ``FileStatus`` objects that Spark listed when it loaded the scan."""
    return scan._jdf.queryExecution().analyzed().relation().location().allFiles()


def _build_encoder(
    spark: SparkSession, class_name: str, **getter_encoders: JavaObject
) -> JavaObject:
    """Build an encoder with one column for each of the given getters of a JVM class.

    ``Encoders.bean`` follows every getter, so it fails on ``Path``, whose parent creates a circular type reference.
    """
    jvm = spark._jvm
    encoders = jvm.org.apache.spark.sql.catalyst.encoders.AgnosticEncoders
    option = jvm.scala.Option
    metadata = jvm.org.apache.spark.sql.types.Metadata.empty()
    fields = [
        encoders.EncoderField(
            name, encoder, False, metadata, option.apply(name), option.empty()
        )
        for name, encoder in getter_encoders.items()
    ]
    class_tag = jvm.scala.reflect.ClassTag.apply(
        jvm.java.lang.Class.forName(class_name)
    )
    return encoders.JavaBeanEncoder(class_tag, jvm.PythonUtils.toSeq(fields))


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
