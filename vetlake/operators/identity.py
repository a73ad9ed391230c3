"""Entity resolution for pets that were registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions.text import normalised
from vetlake.operators.components import assign_connected_groups
from vetlake.operators.groups import skew_aware_join


def resolve_pet_identities(pets: DataFrame) -> DataFrame:
    """Map each ``pet_id`` to its canonical id (the smallest id of the same animal) and count that animal's ids.

    Two ids match if any of their rows, including old versions, share a valid 15-digit microchip number
    or the same owner, name and date of birth. Each id is linked only to the smallest id with the same match
    key, so the number of edges for a common key grows linearly rather than quadratically.
    """
    microchip = F.translate("microchip_id", " -", "")
    profile_key = F.array(
        "owner_id", normalised(F.col("name")), F.col("date_of_birth").cast("string")
    )
    match_keys = F.array(
        F.when(microchip.rlike(r"\A(?!0{15})\d{15}\z"), F.array(microchip)),
        F.when(F.col("date_of_birth").isNotNull(), profile_key),
    )
    pet_keys = (
        pets.select(F.col("pet_id").alias("a"), F.explode(match_keys).alias("trait"))
        .dropna()
        .distinct()
    )
    shared_keys = (
        pet_keys.groupBy("trait")
        .agg(F.min("a").alias("b"), F.count("*").alias("n_ids"))
        .filter("n_ids > 1")
    )
    edges = skew_aware_join(pet_keys, shared_keys, ["trait"], "inner").select("a", "b")
    components = assign_connected_groups(
        pets.select("pet_id").distinct(), "pet_id", edges
    )
    return components.withColumnsRenamed(
        {"group_id": "canonical_pet_id", "group_size": "n_ids"}
    )
