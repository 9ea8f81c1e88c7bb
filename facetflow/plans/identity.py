"""Visitor identity: devices that belong to one person.

Devices, registered user ids and email addresses are nodes; every event
links the nodes it carries.  People are the connected components of that
graph, followed transitively (two devices sharing an email are one person,
and so is a third device logged into either one's user id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.functions import parse
from facetflow.functions.text import blank_to
from facetflow.operators.graph import connected_components
from facetflow.session import stored

DEVICE, USER, EMAIL = "d:", "u:", "e:"


def identity_links(events: DataFrame) -> DataFrame:
    """Per event, its device, user and email nodes (NULL where absent), de-duplicated."""
    user = parse.user_number("user_id_db")
    email = blank_to("email_address", None)
    return events.select(
        F.when(F.col("device_id").isNotNull(), F.concat(F.lit(DEVICE), "device_id")).alias("d"),
        F.when(user.isNotNull() & (user != 0), F.concat(F.lit(USER), user.cast("string"))).alias("u"),
        F.when(email.isNotNull(), F.concat(F.lit(EMAIL), email)).alias("e"),
    ).distinct()


def visitor_identity_groups(events: DataFrame) -> DataFrame:
    """One row per device: its group (smallest device id of the person) and the person's size."""
    links = stored(identity_links(events), "identity_links")
    nodes = links.select(F.explode(F.array("d", "u", "e")).alias("node")).where(F.col("node").isNotNull())
    # Two links connect all three nodes of an event.
    edges = links.select(F.coalesce("d", "u").alias("src"), F.explode(F.array("u", "e")).alias("dst")).where(F.col("src") != F.col("dst"))
    comps = connected_components(nodes, edges)
    kind = F.substring("node", 1, 2)
    sizes = comps.groupBy("component").agg(
        F.count_if(kind == DEVICE).alias("devices"),
        F.count_if(kind == USER).alias("users"),
        F.count_if(kind == EMAIL).alias("emails"),
    )
    devices = comps.where(kind == DEVICE)
    return devices.join(sizes, "component").select(
        F.substring("node", 3, 1 << 30).alias("device_id"),
        F.substring("component", 3, 1 << 30).alias("group_id"),
        "devices",
        "users",
        "emails",
    )
