"""Spellings of one place, made up for the test."""

from __future__ import annotations

from vendora.plans.city_names import unify_city_names


def test_spellings_meet_by_plain_form_and_by_one_character_in_one_postal_area(spark):
    columns = "{0}_state string, {0}_city string, {0}_zip_code_prefix string"
    customers = [("SP", "SÃO PAULO", "1")] * 3 + [
        ("SP", " SAO  PAULO", "9"), ("SP", "SÃO PAULO", None), ("SP", "SAO PAUL", "1"), ("SP", "SAO PAL", "1"), ("RJ", "SAO PAULO", "1"),
        ("SP", "SAO PAULOX", "2"), (None, "ITU", "3"), (None, "ITO", "3"), ("SP", None, "1"), ("SP ", "SAO PAULO", "1"),
    ]
    found = unify_city_names(
        spark.createDataFrame(customers, columns.format("customer")), spark.createDataFrame([("SP", "SAO PAULO", "1")], columns.format("seller"))
    ).collect()
    assert {(r.state, r.city): (r.place_state, r.place_city, r.accounts) for r in found} == {
        ("SP", "SÃO PAULO"): ("SP", "SAO PAULO", 3), ("SP", " SAO  PAULO"): ("SP", "SAO PAULO", 1), ("SP", "SÃO PAULO"): ("SP", "SAO PAULO", 1),
        ("SP", "SAO PAUL"): ("SP", "SAO PAULO", 1), ("SP", "SAO PAL"): ("SP", "SAO PAULO", 1), ("SP", "SAO PAULO"): ("SP", "SAO PAULO", 1),
        ("SP ", "SAO PAULO"): ("SP", "SAO PAULO", 1), ("RJ", "SAO PAULO"): ("RJ", "SAO PAULO", 1), ("SP", "SAO PAULOX"): ("SP", "SAO PAULOX", 1),
        (None, "ITU"): (None, "ITO", 1), (None, "ITO"): (None, "ITO", 1),
    }
