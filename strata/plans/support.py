"""Support tickets: ticket index, similar-ticket search, resolution recommendations, lookups and credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catalog import read_table
from strata.functions.credit import calculate_credit
from strata.functions.text import Encoder, hashing_encoder
from strata.operators.quality import find_rows
from strata.operators.search import similarity_search
from strata.session import ensure_utc
from strata.sources.sinks import materialize

TICKET_COLUMNS = ["ticket_id", "customer_id", "issue", "category", "resolution", "created_date", "resolved_date",
                  "satisfaction_score", "status"]
# Example monthly charges per subscriber plan, used when the caller gives none.
EXAMPLE_PLAN_CHARGES = {"Basic 4G": 25.0, "Unlimited 5G": 60.0, "Business Pro": 90.0, "Family Share": 120.0,
                        "Prepaid Lite": 15.0}


def _norm_status() -> F.Column:
    return F.lower(F.trim(F.col("status")))


def ticket_index(tickets: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """One row per ticket with its issue's vector; the whole issue text is embedded."""
    encoder = encoder or hashing_encoder()
    base = tickets.select("ticket_id", "customer_id", "issue", "category", "resolution", "satisfaction_score",
                          "status")
    return encoder(base, "issue", "embedding")


def open_requests(index: DataFrame) -> DataFrame:
    """Tickets not yet resolved: the search queries."""
    return index.filter(~F.coalesce(_norm_status() == "resolved", F.lit(False)))


def resolved_candidates(index: DataFrame) -> DataFrame:
    return index.filter((_norm_status() == "resolved") & F.col("resolution").isNotNull())


def similar_tickets(index: DataFrame, k: int = 3) -> DataFrame:
    """For each open ticket, the k most similar resolved tickets with their resolutions."""
    queries = open_requests(index).select(F.col("ticket_id").alias("query_id"), "embedding")
    candidates = resolved_candidates(index)
    hits = similarity_search(candidates, queries, k, carry_columns=["ticket_id"], tie_columns=["ticket_id"])
    details = candidates.select("ticket_id", "issue", "category", "resolution")
    return (hits.join(details, "ticket_id", "inner")
            .select("query_id", "rank", "ticket_id", "issue", "category", "resolution", "score"))


def recommend_resolution(index: DataFrame, subscribers: DataFrame, k: int = 3) -> DataFrame:
    """Per open request and matching subscriber: details, similar ticket ids, best resolution.

    Matches are grouped per request; each group holds at most k rows.
    """
    requests = open_requests(index).select(F.col("ticket_id").alias("request_id"), "customer_id")
    matches = similar_tickets(index, k)
    per_request = matches.groupBy("query_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "ticket_id"))), lambda s: s["ticket_id"])
        .alias("similar_ticket_ids"),
        F.min_by("resolution", "rank").alias("recommended_resolution"))
    subs = subscribers.select(F.col("customer_id").alias("__cid"), "name", "plan", "data_usage_gb")
    with_subs = requests.join(subs, requests["customer_id"] == subs["__cid"], "left").drop("__cid")
    out = with_subs.join(per_request, with_subs["request_id"] == per_request["query_id"], "left")
    return out.select("request_id", "customer_id", "name", "plan", "data_usage_gb",
                      F.coalesce(F.col("similar_ticket_ids"), F.array().cast("array<string>"))
                      .alias("similar_ticket_ids"), "recommended_resolution")


def ticket_lookup(tickets: DataFrame, ticket_id: str | None = None, issue_contains: str | None = None) -> DataFrame:
    """Tickets by exact id and/or literal substring of the issue; values are bound, never spliced into SQL."""
    if ticket_id is None and issue_contains is None:
        raise ValueError("give a ticket id or an issue substring")
    equals = {"ticket_id": ticket_id} if ticket_id is not None else {}
    contains = {"issue": issue_contains} if issue_contains is not None else {}
    return find_rows(tickets, equals, contains).select(*TICKET_COLUMNS)


def prorated_credits(tickets: DataFrame, subscribers: DataFrame, plan_charges: dict[str, float]) -> DataFrame:
    """Credit per resolved billing ticket: monthly charge × remaining days of the month / 30."""
    billing = tickets.filter((F.lower(F.trim(F.col("category"))) == "billing") & F.col("resolved_date").isNotNull())
    subs = subscribers.select(F.col("customer_id").alias("__cid"), "plan")
    j = billing.join(subs, billing["customer_id"] == subs["__cid"], "left")
    charges = F.create_map(*[x for name, charge in plan_charges.items() for x in (F.lit(name), F.lit(float(charge)))]) \
        if plan_charges else F.create_map().cast("map<string,double>")
    days = F.datediff(F.last_day("resolved_date"), F.col("resolved_date")).cast("int")
    charge = F.element_at(charges, F.col("plan")).cast("double")
    return j.select("ticket_id", "customer_id", "plan", charge.alias("monthly_charge"),
                    days.alias("days_remaining"), calculate_credit(charge, days).alias("credit"))


# ------------------------------------------------------------------- jobs ----

def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "support_tickets")


def ticket_index_job(spark, tables_dir):
    """Build and store the ticket index; returns the stored table."""
    return materialize(ticket_index(_tickets(spark, tables_dir)), "ticket_index")


def similar_tickets_job(spark, tables_dir):
    return similar_tickets(materialize(ticket_index(_tickets(spark, tables_dir)), "ticket_index"))


def recommend_job(spark, tables_dir):
    index = materialize(ticket_index(_tickets(spark, tables_dir)), "ticket_index")
    return recommend_resolution(index, read_table(spark, tables_dir, "subscribers"))


def ticket_lookup_job(spark, tables_dir, ticket_id: str | None = None, issue_contains: str | None = "Wi-Fi"):
    return ticket_lookup(_tickets(spark, tables_dir), ticket_id, issue_contains)


def prorated_credit_job(spark, tables_dir, plan_charges: dict[str, float] | None = None):
    return prorated_credits(_tickets(spark, tables_dir), read_table(spark, tables_dir, "subscribers"),
                            EXAMPLE_PLAN_CHARGES if plan_charges is None else plan_charges)
