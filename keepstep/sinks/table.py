"""Operations on catalog tables with at most one partition column."""

from __future__ import annotations

import copy
import json
import re
import secrets
from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from keepstep.bounded import collect_at_most, evaluate, local_frame
from keepstep.functions.names import quote_identifiers, quote_identifier
from keepstep.functions.partitions import (
    HIVE_DEFAULT_PARTITION,
    validated_partition_value,
    normalize_partition_values,
)
from keepstep.operators.shaping import align_by_name
from keepstep.session import new_id
from keepstep.sinks.files import HadoopFileSystems, parallel_map
from keepstep.sinks.layout import OVERWRITE_MODE_KEY, WriteDistribution, Writer

# A partition value as a string, or None for null. An unpartitioned table has the single partition None.
Partition = str | None

# Exceeding this many partitions in one load indicates a poorly chosen partition column.
MAX_PARTITIONS = 1_000_000

# Prefixes of the table properties that control how data files are written.
_FORMAT_PROPERTIES = (
    "orc.",
    "parquet.",
    "avro.",
    "compression",
    "serialization.",
    "skip.",
)

_NAME = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


def is_valid_catalog_name(name: str) -> bool:
    """Return whether ``name`` is one to three dot-separated identifiers, and so safe to interpolate into SQL."""
    return bool(_NAME.fullmatch(name))


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the database if it doesn't exist."""
    location_clause = "LOCATION :location" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_validate_name(name)} {location_clause}",
        {"location": location},
    )


def _validate_name(name: str) -> str:
    if not is_valid_catalog_name(name):
        raise ValueError(f"not a valid catalog name: {name!r}")
    return name


def _fields_to_ddl(fields: Iterable[StructField]) -> str:
    return (
        "("
        + ", ".join(
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in fields
        )
        + ")"
    )


def _parse_partition_value(folder: str) -> Partition:
    value = unquote(folder.partition("=")[2])
    return None if value == HIVE_DEFAULT_PARTITION else value


class Table:
    """Reads and single-statement writes on a catalog table. Use a ``Change`` for writes that need crash recovery."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {_validate_name(name)} AS JSON").collect()[0][
                0
            ]
        )
        partition_columns = metadata.get("partition_columns", [])
        if len(partition_columns) > 1:
            raise ValueError(
                f"{name} has more than one partition column: {partition_columns}"
            )
        self.spark = spark
        self.name = ".".join([*metadata["namespace"], metadata["table_name"]])
        self.schema = spark.table(name).schema
        self.partition_column: str | None = next(iter(partition_columns), None)
        self.location: str = metadata["location"]
        self.is_external = metadata["type"] == "EXTERNAL"
        self._is_hive = metadata.get("provider") == "hive"
        self._has_statistics = "statistics" in metadata
        properties = metadata.get("table_properties", {})
        self._format = {
            key: value
            for key, value in properties.items()
            if key.startswith(_FORMAT_PROPERTIES)
        }

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_column: str | None = None,
        storage_format: str = "orc",
        location: str | None = None,
        *,
        hive_syntax: bool = False,
    ) -> Table:
        """Create the table ``name`` if it doesn't exist and return it. Passing ``location`` makes it external.

        With ``hive_syntax``, the DDL uses ``STORED AS``, which requires a Hive metastore.
        Existing partition directories are not registered in the catalog until ``repair`` is called.
        """
        statement = f"CREATE TABLE IF NOT EXISTS {_validate_name(name)} {_fields_to_ddl(schema)}"
        statement += f" {'STORED AS' if hive_syntax else 'USING'} {_validate_name(storage_format)}"
        if partition_column:
            statement += f" PARTITIONED BY ({quote_identifier(partition_column)})"
        if location:
            statement += " LOCATION :location"
        spark.sql(statement, {"location": location})
        return cls(spark, name)

    def seen_from(self, spark: SparkSession) -> Table:
        """Return a copy of this object that reads and writes through another session on the same catalog."""
        table = copy.copy(self)
        table.spark = spark
        return table

    def empty_copy(self, name: str, location: str) -> Table:
        """Create an empty external table whose data files are compatible with this table."""
        properties_sql = ", ".join(
            f"{json.dumps(key)} = {json.dumps(value)}"
            for key, value in self._format.items()
        )
        statement = (
            f"CREATE TABLE {_validate_name(name)} LIKE {self.name} LOCATION :location"
        )
        self.spark.sql(
            statement
            + (f" TBLPROPERTIES ({properties_sql})" if properties_sql else ""),
            {"location": location},
        )
        table = Table(self.spark, name)
        table.add_columns(self.schema)
        return table

    def lacking(self, schema: StructType) -> StructType:
        """Return the columns of ``schema`` that are missing from this table."""
        existing_names = {name.lower() for name in self.schema.names}
        return StructType(
            [
                field
                for field in schema.toNullable()
                if field.name.lower() not in existing_names
            ]
        )

    def widened(self, schema: StructType) -> Table:
        """Return a copy of this object with the schema that ``add_columns`` would produce. The catalog is unchanged."""
        table = copy.copy(self)
        insert_index = len(self.schema) - bool(self.partition_column)
        table.schema = StructType(
            [
                *self.schema[:insert_index],
                *self.lacking(schema),
                *self.schema[insert_index:],
            ]
        )
        return table

    def add_columns(self, schema: StructType) -> None:
        """Add the columns of ``schema`` that are missing from this table. They are null for existing rows."""
        if missing_fields := self.lacking(schema):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS {_fields_to_ddl(missing_fields)}"
            )
            self.schema = self.spark.table(self.name).schema

    def read(self) -> DataFrame:
        """Read all rows, with the partition column last."""
        df = self.spark.table(self.name)
        if len(df.columns) < len(self.schema):
            df = df.to(self.schema)
        if self._is_hive and self.partition_column:
            # A Hive SerDe returns the null partition's directory name instead of null.
            return normalize_partition_values(df, self.partition_column)
        return df

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions. All others are pruned without listing their files."""
        return self.read().filter(self.is_in(partitions))

    def files(self) -> DataFrame:
        """List the ``partition`` and ``file_size`` of each data file under the table location without opening it."""
        escaped_location = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", self.location)
        files_df = self.spark.read.load(
            escaped_location, "binaryFile", recursiveFileLookup=True
        )
        encoded_value = (
            F.regexp_extract("path", "=([^/=]*)/[^/]*$", 1)
            if self.partition_column
            else F.lit(HIVE_DEFAULT_PARTITION)
        )
        partition_value = F.nullif(
            F.url_decode(F.replace(encoded_value, F.lit("+"), F.lit("%2B"))),
            F.lit(HIVE_DEFAULT_PARTITION),
        )
        return files_df.select(
            partition_value.alias("partition"), F.col("length").alias("file_size")
        )

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching stored or aligned rows in ``partitions``. It never evaluates to null."""
        partition_expr, data_type = self._partition_name, self._partition_type
        # The metastore can also prune integer and date partitions, but only if the column isn't cast.
        if isinstance(data_type, IntegralType | DateType):
            partition_expr = quote_identifier(self.partition_column)
        else:
            data_type = StringType()
        # Build one SQL expression to avoid a JVM call per value. Hex literals need no escaping.
        literals = (
            f"string(X'{value.encode().hex()}')"
            for value in partitions
            if value is not None
        )
        values_sql = ", ".join(
            f"CAST({literal} AS {data_type.simpleString()})" for literal in literals
        )
        predicate = (
            f"{partition_expr} IS NOT NULL AND {partition_expr} IN ({values_sql})"
            if values_sql
            else "false"
        )
        return F.expr(
            f"{partition_expr} IS NULL OR {predicate}"
            if None in partitions
            else predicate
        )

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        if not self.partition_column:
            return {None}
        values = set(map(_parse_partition_value, self._listed_folders()))
        self._check_spelling(values - {None})
        return values

    def unusual_locations(
        self, partitions: Collection[Partition]
    ) -> dict[Partition, str]:
        """Return the locations of any ``partitions`` that are registered outside their default directory."""
        if not self.partition_column or not partitions:
            return {}
        catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        partition_dirs = self._folders_of(partitions)
        to_hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path
        to_scala_map = self.spark._jvm.PythonUtils.toScalaMap

        def get_location(partition: Partition) -> str:
            spec = to_scala_map(
                {self.partition_column: partition or HIVE_DEFAULT_PARTITION}
            )
            return to_hadoop_path(
                catalog.getPartition(*self.name.split("."), spec).location()
            ).toString()

        locations = zip(partition_dirs, parallel_map(get_location, partition_dirs))
        return {
            partition: path
            for partition, path in locations
            if path != f"{self.location}/{partition_dirs[partition]}"
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions in ``df``, which must be read from or aligned to this table."""
        return set(self.rows_per_partition(df))

    def rows_per_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows per partition in ``df``, which must be read from or aligned to this table."""
        counts_df = (
            df.selectExpr(f"{self._partition_name} AS name").groupBy("name").count()
        )
        return dict(
            collect_at_most(counts_df, MAX_PARTITIONS, f"partitions for {self.name}")
        )

    def align(self, df: DataFrame) -> DataFrame:
        """Align ``df`` by name to this table's column order and types, as if it had been read from the table."""
        aligned_df = align_by_name(df, self.schema)
        if not self.partition_column:
            return aligned_df
        return aligned_df.withColumn(
            self.partition_column,
            validated_partition_value(aligned_df, self.partition_column),
        )

    def align_keys(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Select the ``keys`` columns from ``df`` and cast them to this table's types."""
        key_columns = quote_identifiers(keys)
        return align_by_name(
            df.select(*key_columns), self.read().select(*key_columns).schema
        )

    def arranged(
        self,
        df: DataFrame,
        distribution: WriteDistribution = WriteDistribution.BY_PARTITION,
        file_prefix: str = "part",
        writer: Writer | None = None,
    ) -> DataFrame:
        """Return ``df`` with the column order, distribution and session needed to insert it into this table."""
        settings = {
            OVERWRITE_MODE_KEY: "dynamic",
            "hive.exec.dynamic.partition.mode": "nonstrict",
            "spark.sql.hive.convertInsertingPartitionedTable": "true",
            "spark.sql.hive.convertInsertingUnpartitionedTable": "true",
            "mapreduce.output.basename": file_prefix,
            # With the default attempt ID, output left behind by a killed write would also be committed.
            "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31)),
        }
        projected_df = df.select(*quote_identifiers(self.schema.names))
        return (writer or Writer(self.spark)).arrange(
            projected_df, self.partition_column, settings, distribution
        )

    def append(
        self,
        df: DataFrame,
        distribution: WriteDistribution = WriteDistribution.BY_PARTITION,
    ) -> None:
        """Append ``df`` as new files, leaving existing files unchanged."""
        self.arranged(df, distribution).write.insertInto(self.name)
        self.refresh()

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not read from this table."""
        self.arranged(df).write.insertInto(self.name, overwrite=True)
        self.refresh()

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop the partitions and their data using a constant number of statements."""
        if partitions and not self.partition_column:
            self._truncate()
        elif partition_dirs := partitions and self._folders_of(partitions):
            if self.is_external:
                self._blank_out(partition_dirs)
            clauses, params = self._partition_clauses(partition_dirs, {})
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}", params
            )

    def take_files(
        self, source_dirs: Sequence[str], locations: Mapping[Partition, str]
    ) -> None:
        """Move data files into this table from ``source_dirs``, which must have the same partition layout."""
        fs = HadoopFileSystems(self.spark)
        moves = [(source_dir, self.location) for source_dir in source_dirs]
        if self.partition_column:
            moves = [
                (
                    f"{source_dir}/{folder}",
                    locations.get(
                        _parse_partition_value(folder), f"{self.location}/{folder}"
                    ),
                )
                for source_dir in source_dirs
                for folder in fs.data_files(source_dir)
            ]
        parallel_map(lambda move: fs.move(*move), moves)

    def list_partitions(
        self, partitions: Collection[Partition], locations: Mapping[Partition, str]
    ) -> None:
        """Register ``partitions`` in the catalog and refresh table metadata after files have been moved in."""
        if self.partition_column and partitions:
            clauses, params = self._partition_clauses(partitions, locations)
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}", params
            )
        if self._has_statistics and partitions:
            self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS NOSCAN")
        self.refresh()

    def repair(self) -> None:
        """Register partitions missing from the catalog and refresh the file listing, without rewriting data."""
        # Partition recovery scans every partition and submits it to the catalog, so run it only if one is missing.
        if self.partition_column and self._stored_folders() - self._listed_folders():
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self.refresh()

    def refresh(self) -> None:
        """Invalidate this session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self.name)

    @property
    def _partition_name(self) -> str:
        """SQL expression for a row's partition value as a string."""
        return f"string({quote_identifier(self.partition_column) if self.partition_column else 'NULL'})"

    @property
    def _partition_type(self) -> DataType:
        return (
            self.schema[self.partition_column].dataType
            if self.partition_column
            else StringType()
        )

    def _listed_folders(self) -> set[str]:
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        return {
            folder
            for (folder,) in collect_at_most(
                partitions_df, MAX_PARTITIONS, f"partitions in {self.name}"
            )
        }

    def _folders_of(self, partitions: Collection[Partition]) -> dict[Partition, str]:
        """Map ``partitions`` to their directory names, skipping any that aren't registered in the catalog."""
        registered_dirs = {
            _parse_partition_value(folder): folder for folder in self._listed_folders()
        }
        return {
            partition: registered_dirs[partition]
            for partition in partitions
            if partition in registered_dirs
        }

    def _stored_folders(self) -> set[str]:
        return {
            name
            for name in HadoopFileSystems(self.spark).data_files(self.location)
            if "=" in name
        }

    def _check_spelling(self, values: set[str]) -> None:
        """Reject non-canonical partition values: Spark would write ``month=1`` instead of overwriting ``month=01``."""
        data_type = self._partition_type
        if values and not isinstance(data_type, StringType):
            values_array = F.from_json(
                F.lit(json.dumps(sorted(values))), "array<string>"
            )
            noncanonical_expr = F.filter(
                values_array,
                lambda value: ~value.eqNullSafe(
                    value.try_cast(data_type).cast("string")
                ),
            )
            if noncanonical_values := evaluate(self.spark, noncanonical_expr)[0]:
                raise ValueError(
                    f"{self.name} has partitions that Spark would spell differently: {noncanonical_values}"
                )

    def _partition_clauses(
        self, partitions: Collection[Partition], locations: Mapping[Partition, str]
    ) -> tuple[list[str], list[Partition]]:
        """Return a ``PARTITION`` clause for each partition, and the positional parameters to bind."""
        clauses, params = [], []
        for partition in partitions:
            location_params = [locations[partition]] if partition in locations else []
            clauses.append(
                f"PARTITION ({quote_identifier(self.partition_column)} = ?)"
                + " LOCATION ?" * len(location_params)
            )
            params += [partition, *location_params]
        return clauses, params

    def _truncate(self) -> None:
        if not self.is_external:
            self.spark.sql(f"TRUNCATE TABLE {self.name}")
            return
        # External tables can't be truncated, only overwritten, which writes a file even for an empty DataFrame.
        prefix = f"_blank-{new_id()}"
        empty_df = self.spark.range(0).select().to(self.schema)
        self.arranged(empty_df, WriteDistribution.AS_READ, prefix).write.insertInto(
            self.name, overwrite=True
        )
        HadoopFileSystems(self.spark).remove_placeholders(
            self.location, prefix, keep_folder=True
        )

    def _blank_out(self, partition_dirs: Mapping[Partition, str]) -> None:
        """Delete the data in external partitions. A drop alone would leave files for the next repair to restore.

        A single dynamic overwrite needs a row for every partition it replaces. These placeholder rows are
        written to hidden files that readers ignore, which are then deleted.
        """
        prefix = f"_blank-{new_id()}"
        fs = HadoopFileSystems(self.spark)
        values_df = local_frame(
            self.spark, [(partition,) for partition in partition_dirs], "value string"
        )
        placeholder_df = values_df.select(
            F.col("value").cast(self._partition_type).alias(self.partition_column)
        ).to(self.schema)
        self.arranged(
            placeholder_df, WriteDistribution.AS_READ, prefix
        ).write.insertInto(self.name, overwrite=True)
        parallel_map(
            lambda folder: fs.remove_placeholders(f"{self.location}/{folder}", prefix),
            partition_dirs.values(),
        )
