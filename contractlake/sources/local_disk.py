"""Speed up small-file writes to a local or mounted disk by avoiding a subprocess per file.

Without its native library, Hadoop spawns `chmod` for every file and directory it creates, which
dominates the write time of per-lot files. A small `RawLocalFileSystem` subclass sets the same
permissions with a system call. It is compiled at runtime with Spark's bundled Janino compiler, so
the package ships no binary.
"""

import logging
import threading
import zipfile

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from contractlake.sources.files import PARQUET_OPTIONS, UniqueFolder
from contractlake.sources.scratch import driver_folder

logger = logging.getLogger(__name__)

_JAVA_CLASS_NAME = "contractlake.DirectLocalFileSystem"
_JAVA_SOURCE = """
package contractlake;

import java.nio.file.Files;
import java.nio.file.attribute.PosixFilePermissions;
import org.apache.hadoop.fs.Path;
import org.apache.hadoop.fs.permission.FsPermission;

public class DirectLocalFileSystem extends org.apache.hadoop.fs.RawLocalFileSystem {
    public void setPermission(Path path, FsPermission permission) throws java.io.IOException {
        java.nio.file.Path file = pathToFile(path).toPath();
        // Java cannot keep a sticky or set-group-id bit, so those cases are left to Hadoop.
        if (permission.getStickyBit()
                || !file.getFileSystem().supportedFileAttributeViews().contains("unix")
                || (((Integer) Files.getAttribute(file, "unix:mode")).intValue() & 07000) != 0) {
            super.setPermission(path, permission);
        } else {
            String letters = permission.getUserAction().SYMBOL
                    + permission.getGroupAction().SYMBOL + permission.getOtherAction().SYMBOL;
            Files.setPosixFilePermissions(file, PosixFilePermissions.fromString(letters));
        }
    }
}
"""

_LOCK = threading.Lock()
_OPTIONS: dict[str, dict[str, str]] = {}


def direct_writer_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options that use the subclass, or the defaults if its JAR cannot be added."""
    # Cache by UUID: JARs are per session, and streams create a new session wrapper for each batch.
    session_id = spark._jsparkSession.sessionUUID()
    with _LOCK:
        if session_id not in _OPTIONS:
            try:
                _add_jar(spark)
                _OPTIONS[session_id] = PARQUET_OPTIONS | {
                    "fs.file.impl": _JAVA_CLASS_NAME
                }
            except (OSError, Py4JError, PySparkException) as error:
                logger.warning("Lot folders will be slower to write: %s", error)
                _OPTIONS[session_id] = PARQUET_OPTIONS
        return _OPTIONS[session_id]


def _add_jar(spark: SparkSession) -> None:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.setTargetVersion(8)
    compiler.cook(_JAVA_SOURCE)
    jar_dir = UniqueFolder(driver_folder(spark), "local-disk")
    jar_dir.make_folder()
    jar = jar_dir / f"{jar_dir.name}.jar"
    with zipfile.ZipFile(jar.local_path, "w") as archive:
        archive.writestr(
            f"{_JAVA_CLASS_NAME.replace('.', '/')}.class",
            compiler.getBytecodes()[_JAVA_CLASS_NAME],
        )
    spark.sql(f'ADD JAR "{jar.local_path}"')
    # The driver commits the files, but its Hadoop configuration does not pick up added JARs.
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if hadoop_conf.getClassByNameOrNull(_JAVA_CLASS_NAME) is None:
        java = spark._jvm.java
        urls = spark.sparkContext._gateway.new_array(java.net.URL, 1)
        urls[0] = java.io.File(jar.local_path).toURI().toURL()
        hadoop_conf.setClassLoader(
            java.net.URLClassLoader(urls, hadoop_conf.getClassLoader())
        )
