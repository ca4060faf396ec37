"""Dimension member lists for the airline and airport filters in cube clients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import total
from flightmart.functions.text import initial
from flightmart.operators.numbering import number_rows
from flightmart.operators.rows import create_literal_df, stack_rows, union_all
from flightmart.sources.scratch import ScratchDir
from flightmart.warehouse.star import ROLES, UNKNOWN, StarSchema

_NAME_COLUMNS = {
    "airline": "airline_name",
    "origin": "airport_name",
    "dest": "airport_name",
}
_MEMBER_COLUMNS = ("member_key", "member_name")


def list_members(star: StarSchema, scratch: ScratchDir) -> DataFrame:
    """List airline, origin and destination members with their ``flights`` count and ``position`` in key order.

    Each role's Unknown member sorts last and counts the facts whose foreign key is null or unmatched.
    """
    roles = [role for role in ROLES if role.name in _NAME_COLUMNS]
    members = union_all(
        star.members(role.dimension).select(
            F.lit(role.name).alias("role"),
            F.col(role.dimension.key).alias("key"),
            F.col(role.dimension.key).alias("member_key"),
            F.col(_NAME_COLUMNS[role.name]).alias("member_name"),
        )
        for role in roles
    )
    fact_keys = stack_rows(
        {"role": F.lit(role.name), "key": F.col(role.fact_key)} for role in roles
    )
    flight_counts = (
        star.facts.select(fact_keys)
        .groupBy("role", "key")
        .agg(F.count("*").alias("flights"))
    )
    unknown_members = create_literal_df(
        members.sparkSession, [(role.name,) for role in roles], {"role": "string"}
    )
    member_counts = scratch.keep(
        members.join(flight_counts, ["role", "key"], "full")
        .unionByName(unknown_members, allowMissingColumns=True)
        .groupBy("role", "member_key", "member_name")
        .agg(total("flights").alias("flights"))
        .withColumns(
            {"is_unknown": F.isnull("member_key"), "initial": initial("member_key")}
        )
    )
    labels = [
        F.when(F.col("is_unknown"), UNKNOWN).otherwise(F.col(name)).alias(name)
        for name in _MEMBER_COLUMNS
    ]
    numbered_df = number_rows(
        member_counts,
        "position",
        ["is_unknown", "initial"],
        "member_key",
        within=["role"],
    )
    return numbered_df.select("role", *labels, "position", "flights")
