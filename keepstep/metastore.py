"""An embedded Hive metastore for sessions started without Hive support."""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

from keepstep.session import new_id, clone_session, get_checkpoint_dir

_CATALOG_IMPLEMENTATION_KEY = "spark.sql.catalogImplementation"


def with_metastore(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if it has a Hive metastore, otherwise a clone backed by an embedded metastore.

    The embedded metastore runs in-process, ends with the process and opens no port. It shares no tables with ``spark``.
    """
    if spark.conf.get(_CATALOG_IMPLEMENTATION_KEY) == "hive":
        return spark
    return clone_session(
        spark,
        {},
        catalog_of=_create_embedded_session(
            spark.sparkContext, get_checkpoint_dir(spark)
        ),
    )


@lru_cache(maxsize=1)
def _create_embedded_session(context: SparkContext, shared: str) -> SparkSession:
    metastore_name = f"keepstep_metastore_{new_id()}"
    jvm = context._jvm
    # Prevent Derby from writing its log to the working directory.
    if not any(
        map(jvm.System.getProperty, ("derby.system.home", "derby.stream.error.file"))
    ):
        jvm.System.setProperty("derby.stream.error.file", os.devnull)
    options = jvm.java.util.HashMap()
    options.putAll(
        {
            _CATALOG_IMPLEMENTATION_KEY: "hive",
            "spark.sql.warehouse.dir": f"{shared}/{metastore_name}/warehouse",
            "hive.exec.scratchdir": f"{shared}/{metastore_name}/scratch",
            "javax.jdo.option.ConnectionURL": f"jdbc:derby:memory:{metastore_name};create=true",
        }
    )
    return SparkSession(
        context,
        jvm.org.apache.spark.sql.classic.SparkSession(context._jsc.sc(), options),
    )
