"""Input tables for the analysis jobs, read with fixed schemas from Parquet directories or databases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthmap.sources.database import Table
from hearthmap.sources.files import HadoopFileSystem
from hearthmap.sources.price_database import SALE_PARTITION_COLUMNS
from hearthmap.sources.schemas import GAZETTEER_FORMAT, SALES_FORMAT

# A point, line or polygon, nested as part > ring > vertex. Ring 0 of each part is the exterior; the rest are holes.
GEOMETRY_TYPE = (
    "struct<kind: string, pieces: array<array<array<struct<x: double, y: double>>>>>"
)

SCHEMAS = {
    "pp_data": f"db_id bigint, {SALES_FORMAT.ddl}",
    "pp_lines": "line_id bigint, file_name string, line_text string",
    "pp_changes": f"change_id bigint, published_at timestamp, {SALES_FORMAT.ddl}",
    "postcode_data": f"db_id bigint, {GAZETTEER_FORMAT.ddl}",
    "postcode_lines": "line_id bigint, line_text string",
    "pois": f"poi_id bigint, tags map<string, string>, geometry {GEOMETRY_TYPE}",
    "tag_sets": "tagset string, tag_key string, tag_value string",
    "street_edges": (
        "edge_id bigint, from_node bigint, to_node bigint, from_lat double, from_lon double, to_lat double, "
        "to_lon double, length_m double, oneway boolean, highway string, street_name string"
    ),
    "boundaries": f"place_id bigint, place_name string, place_level string, geometry {GEOMETRY_TYPE}",
    "study_areas": (
        "area_id bigint, min_lat double, max_lat double, min_lon double, max_lon double, date_from date, "
        "date_to date, property_type string, place_name string"
    ),
    "valuation_requests": (
        "request_id bigint, latitude double, longitude double, valuation_date date, property_type string, "
        "submitted_at timestamp"
    ),
}


def _table_property(table_name: str, description: str) -> property:
    return property(lambda dataset: dataset.read(table_name), doc=description)


@dataclass(frozen=True)
class Dataset:
    """Reads input tables from a database, or from a directory of ``<name>.parquet`` files or subdirectories.

    ``folder`` may be a comma-separated list of locations. Each table is read from the first one that contains it.
    """

    spark: SparkSession
    folder: str

    sale_lines = _table_property("pp_lines", "Raw lines of yearly sales files.")
    sale_changes = _table_property(
        "pp_changes", "The feed of added, changed and deleted sales."
    )
    gazetteer = _table_property(
        "postcode_data", "Postcodes with their positions, not yet cleaned."
    )
    gazetteer_lines = _table_property(
        "postcode_lines", "Raw lines of a gazetteer release."
    )
    pois = _table_property("pois", "Points of interest: tags and a geometry.")
    tag_rules = _table_property(
        "tag_sets",
        "The rules that say which points of interest belong to which named set.",
    )
    street_edges = _table_property("street_edges", "Directed street segments.")
    boundaries = _table_property("boundaries", "Outlines of named places.")
    study_areas = _table_property(
        "study_areas", "Boxes under study, with optional filters and a place name."
    )
    requests = _table_property("valuation_requests", "Properties to value.")

    @property
    def sales(self) -> DataFrame:
        """Stored property sales. Database reads include the partition columns, for pruning by year and type."""
        return self.read("pp_data", *SALE_PARTITION_COLUMNS)

    def read(self, table_name: str, *extra_columns: str) -> DataFrame:
        for folder in self.folder.split(","):
            table = Table(self.spark, f"{folder.rstrip('/')}/{table_name}")
            parquet_path = f"{folder}/{table_name}.parquet"
            if table.exists():
                return table.read().select(
                    *StructType.fromDDL(SCHEMAS[table_name]).names, *extra_columns
                )
            if HadoopFileSystem(self.spark, folder).exists(parquet_path):
                return self.spark.read.schema(SCHEMAS[table_name]).parquet(parquet_path)
        raise FileNotFoundError(f"there is no table {table_name} in {self.folder}")
