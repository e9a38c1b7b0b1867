"""Buyer identity resolution across the web shop, the customer master and the account master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    when,
    xxhash64,
)

from tillhouse.functions.documents import get_json_field
from tillhouse.functions.text import cleaned, normalize_lowercase, non_blank
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import compute_once, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.similarity import find_similar_text_pairs
from tillhouse.plans.staging.customers import deduplicate_lookup
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_feed

# Maps each source to (feed, id column, email column, phone column or None).
_CONTACT_COLUMNS = {
    "shop": ("shop_customer_rows", "id", "email", None),
    "customer": ("master_customers", "customer_id", "email", "phone"),
    "account": ("master_accounts", "account_id", "company_email", "company_phone"),
}
_BEARERS_PER_TILE = 1000
_MIN_PHONE_DIGITS = 7


def customer_email_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per email address, with its buyer id count per source and its minimum buyer id.

    Each source assigns buyer ids independently, so email is the common join key. An address with many ids is usually a
    placeholder.
    """
    sources = list(_CONTACT_COLUMNS)
    source_flags = (
        read_buyer_contacts(spark, data_dir)
        .dropna(subset=["email"])
        .groupBy("email", "buyer_id")
        .agg(*(bool_or(col("source") == source).alias(source) for source in sources))
    )
    return source_flags.groupBy("email").agg(
        *(count_if(source).alias(f"{source}_ids") for source in sources),
        count("*").alias("distinct_ids"),
        F.min("buyer_id").alias("primary_id"),
        sum(bool_or(source).cast("int") for source in sources).alias("source_count"),
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyer ids that are transitively linked by shared emails or phone numbers.

    ``cluster_id`` is the minimum buyer id in the cluster. Every buyer has one, so it can replace ``buyer_id`` when
    counting people rather than ids.
    """
    return cluster_buyers(checkpoint(read_buyer_contacts(spark, data_dir)))


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customers with the same postcode and names within an edit distance of two.

    These are likely duplicates caused by typos, which matching on contact details alone would not find. The search is
    exhaustive: every qualifying pair is returned.
    """
    customers = deduplicate_lookup(
        read_feed(spark, data_dir, "master_customers"), "customer_id"
    )
    normalized = compute_once(
        customers,
        zip_code=non_blank(get_json_field("address_json", "zip_code")),
        name=lower(concat(non_blank("first_name"), lit(" "), non_blank("last_name"))),
    )
    customer_names = checkpoint(
        normalized.select("customer_id", "zip_code", "name").dropna()
    )

    # Compare each distinct name once per postcode, regardless of how many customers share it.
    name_counts = customer_names.groupBy("zip_code", "name").count()
    exact_matches = name_counts.filter(col("count") > 1).selectExpr(
        "zip_code", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    name_pairs = union_all(
        [
            find_similar_text_pairs(name_counts.drop("count"), "zip_code", "name"),
            exact_matches,
        ]
    )
    customer_pairs = _expand_to_customer_pairs(
        name_pairs, customer_names, name_counts
    ).filter("distance > 0 OR id_a < id_b")
    return customer_pairs.select(
        least("id_a", "id_b").alias("left_id"),
        greatest("id_a", "id_b").alias("right_id"),
        "zip_code",
        "distance",
    )


def read_buyer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows with an id from the three sources, normalizing ``email`` and ``phone`` (null if invalid)."""
    source_dfs = []
    for source, (feed, id_col, email_col, phone_col) in _CONTACT_COLUMNS.items():
        digits = regexp_replace(phone_col or lit(""), "[^0-9]", "")
        contacts = read_feed(spark, data_dir, feed).select(
            lit(source).alias("source"),
            cleaned(id_col).alias("buyer_id"),
            when(col(email_col).contains("@"), normalize_lowercase(email_col)).alias(
                "email"
            ),
            when(length(digits) >= _MIN_PHONE_DIGITS, digits).alias("phone"),
        )
        source_dfs.append(contacts.dropna(subset=["buyer_id"]))
    return union_all(source_dfs)


def cluster_buyers(contacts: DataFrame) -> DataFrame:
    """Return each buyer's cluster id (the minimum buyer id in the cluster) and cluster size.

    Buyers who share a contact are linked to their minimum id rather than pairwise, so the edge count stays linear even
    for widely used placeholder addresses. Emails contain an @ and phone numbers do not, so their values cannot collide.
    """
    buyer_contacts = contacts.select(
        "buyer_id", explode(array("email", "phone")).alias("contact")
    ).dropna()
    id_bounds = buyer_contacts.groupBy("contact").agg(
        F.min("buyer_id").alias("parent"), F.max("buyer_id").alias("last")
    )
    edges = lookup_join(
        buyer_contacts, id_bounds.filter("parent != last"), ["contact"], "inner"
    )
    components = connected_components(
        edges.select(col("buyer_id").alias("node"), "parent")
    )

    cluster_sizes = components.groupBy(col("parent").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    buyers = (
        contacts.select("buyer_id")
        .distinct()
        .join(components, col("buyer_id") == col("node"), "left")
    )
    clustered = buyers.select(
        "buyer_id", coalesce("parent", "buyer_id").alias("cluster_id")
    )
    return lookup_join(clustered, cluster_sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )


def _expand_to_customer_pairs(
    name_pairs: DataFrame, customer_names: DataFrame, name_counts: DataFrame
) -> DataFrame:
    """Expand name pairs to all matching customer pairs. Common names are salted into tiles to avoid join skew."""
    tile_counts = name_counts.select(
        "zip_code", "name", ceil(col("count") / _BEARERS_PER_TILE).alias("tiles")
    )
    for side in "ab":
        name_pairs = lookup_join(
            name_pairs,
            tile_counts.toDF("zip_code", f"text_{side}", f"tiles_{side}"),
            ["zip_code", f"text_{side}"],
        )
    name_pairs, join_keys = checkpoint(name_pairs), [
        "zip_code",
        "text_a",
        "text_b",
        "distance",
        "tile_a",
        "tile_b",
    ]
    num_partitions = int(
        name_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def build_salted_side(this_side: str, other_side: str) -> DataFrame:
        df = lookup_join(
            name_pairs,
            customer_names.toDF(f"id_{this_side}", "zip_code", f"text_{this_side}"),
            ["zip_code", f"text_{this_side}"],
            "inner",
        )
        df = df.withColumn(
            f"tile_{this_side}", pmod(xxhash64(f"id_{this_side}"), f"tiles_{this_side}")
        )
        df = df.withColumn(
            f"tile_{other_side}",
            explode(sequence(lit(0), col(f"tiles_{other_side}") - 1)),
        )
        return df.select(*join_keys, f"id_{this_side}").repartition(
            num_partitions, *join_keys
        )

    return build_salted_side("a", "b").join(build_salted_side("b", "a"), join_keys)
