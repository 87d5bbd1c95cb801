"""Pseudonyms are a keyed hash, the same everywhere, and leave all other values alone."""

from __future__ import annotations

import hashlib
import hmac

from comercia.plans.pseudonyms import NAMES, TABLES, Pseudonyms, list_people, pseudonymize_tables
from comercia.sources.tables import read_tables

KEY = b"a key made up for this test"


def expected(kind: str, text: str | None) -> str | None:
    if text is None:
        return None
    name = "p" + hmac.new(KEY, f"{kind}:{text}".encode(), hashlib.sha256).hexdigest()[:40]
    return name + "@example.invalid" if kind == "email" else name


def test_every_person_is_replaced_and_nothing_else(spark, data_dir):
    tables = read_tables(spark, f"{data_dir}/odd", *TABLES)
    replaced = pseudonymize_tables(tables, Pseudonyms(spark, KEY))
    fields = [*NAMES, "email"]
    place = lambda r: (r.source, r.row_id or 0, r.pos)
    want = sorted((*place(r), *[str(expected(f, r[f])) for f in fields]) for r in list_people(tables).collect())
    people = list_people(replaced)
    assert want and sorted((*place(r), *[str(r[f]) for f in fields]) for r in people.collect()) == want
    assert {r.source for r in people.select("source").distinct().collect()} == {
        "shopper", "staff", "store_doc", "sale_customer", "sale_employee"
    }
    for name, table in tables.items():
        assert replaced[name].dtypes == table.dtypes
        rest = [c for c in table.columns if c not in (*fields, "employees", "customer", "employee")]
        assert sorted(map(repr, replaced[name].select(rest).collect())) == sorted(map(repr, table.select(rest).collect()))


def test_plans_do_not_show_the_key(spark, small):
    people = pseudonymize_tables(read_tables(spark, small, *TABLES), Pseudonyms(spark, KEY))["shopper"]
    plan = people._jdf.queryExecution().toString()
    block = KEY.ljust(64, b"\0")
    assert not any(bytes(b ^ pad for b in block[:8]).hex().upper() in plan.upper() for pad in (0x36, 0x5C, 0))
