"""Jobs that profile the stored tables and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthmap.operators import profile
from hearthmap.operators.transactions import is_usable_postcode, geocode_sales
from hearthmap.sources.dataset import Dataset


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of price, log price and coordinates for geocoded sales."""
    data = Dataset(spark, data_dir)
    geocoded_sales = geocode_sales(
        data.sales.select("postcode", "price"), data.gazetteer
    )
    return profile.numeric_summary(
        geocoded_sales, ["price", "ln(price)", "latitude", "longitude"]
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by year, property type and tenure."""
    sales = Dataset(spark, data_dir).sales
    return profile.group_count(
        sales, "year(date_of_transfer) AS sale_year", "property_type", "tenure_type"
    )


def summarise_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the change feed: row count, price statistics, and counts by status and by property type."""
    return profile.summarise_table(
        Dataset(spark, data_dir).sale_changes,
        ["price"],
        ["record_status", "property_type"],
    )


def profile_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sales table: row count, price and year statistics, and counts for four groupings."""
    year = "year(date_of_transfer)"
    tenure_new = "concat(tenure_type, '|', new_build_flag)"
    groupings = {
        "property_type": "property_type",
        "county": "county",
        "year": year,
        "tenure_new": tenure_new,
    }
    return profile.summarise_table(
        Dataset(spark, data_dir).sales, {"price": "price", "year": year}, groupings
    )


def profile_postcode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the gazetteer before and after cleaning, to show how missing coordinates distort its statistics."""

    def profile_stage(stage: str, df: DataFrame) -> DataFrame:
        numeric_columns = ["easting", "northing", "lattitude", "longitude"]
        groupings = ["country", "status", "usertype", "positional_quality_indicator"]
        return profile.summarise_table(df, numeric_columns, groupings).select(
            lit(stage).alias("stage"), "*"
        )

    gazetteer = Dataset(spark, data_dir).gazetteer
    return profile_stage("raw", gazetteer).union(
        profile_stage("clean", gazetteer.filter(is_usable_postcode()))
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and zero values in each column of the sales and gazetteer tables."""

    def count_missing(table: str) -> DataFrame:
        counts = profile.count_missing_values(
            Dataset(spark, data_dir).read(table).drop("db_id")
        )
        return counts.select(lit(table).alias("table_name"), "*")

    return count_missing("pp_data").union(count_missing("postcode_data"))


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that the postcode join matches, fans out or drops, by year and reason."""
    data = Dataset(spark, data_dir)
    return profile.join_coverage(data.sales, data.gazetteer)


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions stored more than once, as exact duplicates or corrected versions."""
    return profile.find_duplicate_transactions(Dataset(spark, data_dir).sales)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of transactions, postcodes and addresses for each county's sales."""
    distinct_keys = {
        "transactions": ["transaction_unique_identifier"],
        "postcodes": ["postcode"],
        "addresses": [
            "postcode",
            "street",
            "primary_addressable_object_name",
            "secondary_addressable_object_name",
        ],
    }
    estimates = profile.approximate_distinct_counts(
        Dataset(spark, data_dir).sales, ["county"], distinct_keys
    )
    return estimates.withColumnRenamed("row_count", "sale_count")
