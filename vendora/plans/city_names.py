"""Spellings of a city that mean one place.

Buyers and sellers type their city, so one place appears with and without accents,
with odd spaces and with typing errors, and reports by city split it.  Spellings are
one place if their plain forms are equal, or if they share a postal prefix and differ
by one character.  The stored tables stay as they are; the result is a lookup.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.operators.links import group_linked
from vendora.scratch import materialize


def plain_text(text: str | None) -> str | None:
    """Text without accents, outer white space and repeated inner white space."""
    if text is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).split())


def _add_plain_forms(places: DataFrame) -> DataFrame:
    """Add ``plain_state`` and ``plain_city`` to distinct pairs of state and city."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = [pa.array(map(plain_text, batch[c].to_pylist()), pa.string()) for c in ("state", "city")]
            yield pa.RecordBatch.from_arrays([batch["state"], batch["city"], *plain], ["state", "city", "plain_state", "plain_city"])

    return places.select("state", "city").mapInArrow(convert, "state string, city string, plain_state string, plain_city string")


def _one_character_apart(cities: DataFrame) -> DataFrame:
    """Pairs of places (a, b) with the same state and postal prefix whose names differ by one character.

    Two such names become equal when the right character is left out of the
    longer or of both.  So names only meet others that share a shortened form.
    """
    places = F.sequence(F.lit(1), F.length("plain_city"))
    shortened = F.transform(places, lambda i: F.concat(F.substring("plain_city", F.lit(1), i - 1), F.substring("plain_city", i + 1, F.length("plain_city"))))
    forms = cities.where("plain_city != ''").withColumn("form", F.explode(F.array_distinct(F.array_append(shortened, F.col("plain_city")))))
    one = forms.select("state_key", "zip", "form", F.col("place").alias("a"), F.col("plain_city").alias("one"))
    other = forms.select("state_key", "zip", "form", F.col("place").alias("b"), F.col("plain_city").alias("other"))
    met = one.join(other, ["state_key", "zip", "form"]).where("a < b").where(F.levenshtein("one", "other") == 1)
    return met.select("a", "b").distinct()


def unify_city_names(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """For each stored spelling (state, city) the place that it means and how many accounts use it.

    ``place_city`` is the plain spelling with the most accounts of all that mean
    the place, ties by code point.  Spellings in different states are never one
    place; a missing state is a state of its own.  NULL cities are left out.
    """
    columns = lambda df, kind: df.select(*[F.col(f"{kind}_{c}").alias(n) for c, n in (("state", "state"), ("city", "city"), ("zip_code_prefix", "zip"))])
    accounts = columns(customers, "customer").unionByName(columns(sellers, "seller")).where("city is not null")
    accounts = materialize(accounts.groupBy("state", "city", "zip").agg(F.count(F.lit(1)).alias("accounts")), "spellings")
    spelled = accounts.groupBy("state", "city").agg(F.sum("accounts").alias("accounts"))
    plain = _add_plain_forms(spelled).withColumn("state_key", F.coalesce(F.concat(F.lit("="), "plain_state"), F.lit("")))
    plain = materialize(plain.withColumn("place", F.concat_ws("\n", "state_key", "plain_city")), "plain-forms")
    by_zip = accounts.where("zip is not null").alias("x").join(plain.alias("y"), F.expr("x.state <=> y.state and x.city = y.city"))
    links = _one_character_apart(by_zip.select("state_key", "plain_city", "place", "zip").distinct())
    groups = group_linked(links)
    found = spelled.alias("x").join(plain.alias("y"), F.expr("x.state <=> y.state and x.city = y.city"))
    found = found.select("x.state", "x.city", "x.accounts", "plain_state", "plain_city", "place")
    found = found.join(groups, found.place == groups.value, "left").withColumn("group", F.coalesce("first", "place"))
    names = found.groupBy("group", "plain_city").agg(F.sum("accounts").alias("used"))
    chosen = names.groupBy("group").agg(F.min(F.struct((-F.col("used")).alias("order"), "plain_city")).alias("name"))
    return found.join(chosen, "group").select("state", "city", F.col("plain_state").alias("place_state"), F.col("name.plain_city").alias("place_city"), "accounts")
