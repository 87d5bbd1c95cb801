"""Pseudonyms for the names and emails of customers and staff, the same in tables and documents."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.session import new_run_dir
from comercia.sources.tables import read_table, read_tables

KEY_SETTING = "spark.comercia.pseudonyms.secret"
TABLES = ["shopper", "staff", "store_doc", "sale_doc"]
NAMES = ["first_name", "last_name"]
BLOCK = 64


class Pseudonyms:
    """Replaces texts by a keyed hash (HMAC with SHA-256, the first 160 bits).

    Equal texts get equal pseudonyms, and two different ones or a pseudonym and a real name
    coincide with a chance of about one in 2^160 a pair. The key reaches the query as the
    result of a subquery, so plans and event logs don't show it.
    """

    def __init__(self, spark: SparkSession, key: bytes):
        if len(key) < 16:
            raise ValueError("the secret key needs 16 bytes at least")
        block = (key if len(key) <= BLOCK else hashlib.sha256(key).digest()).ljust(BLOCK, b"\0")
        pads = [bytearray(byte ^ pad for byte in block) for pad in (0x36, 0x5C)]
        secret = spark.createDataFrame([tuple(pads)], "inner_pad binary, outer_pad binary")
        self.pads = {f"__{c}": secret.select(c).scalar() for c in secret.columns}

    def replace(self, table: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """``table`` with new ``columns``, whose expressions may hold pseudonyms."""
        # Subqueries can't stand inside functions of arrays, so the key's halves become columns first.
        return table.withColumns(self.pads).withColumns(columns).drop(*self.pads)

    def of(self, kind: str, text: Column) -> Column:
        """The pseudonym of a text; ``kind`` keeps equal texts of different fields apart."""
        message = F.concat(F.col("__inner_pad"), F.lit(f"{kind}:").cast("binary"), text.cast("binary"))
        digest = F.sha2(F.concat(F.col("__outer_pad"), F.unhex(F.sha2(message, 256))), 256)
        name = F.concat(F.lit("p"), F.substring(digest, 1, 40))
        return F.concat(name, F.lit("@example.invalid")) if kind == "email" else name

    def within(self, person: Column, fields: list[str]) -> Column:
        """A struct with its ``fields`` replaced."""
        for f in fields:
            person = person.withField(f, self.of(f, person[f]))
        return person


def pseudonymize_tables(tables: dict[str, DataFrame], pseudonyms: Pseudonyms) -> dict[str, DataFrame]:
    """The four tables with names and emails replaced, and all else unchanged. Nulls stay null."""
    columns = lambda names: {c: pseudonyms.of(c, F.col(c)) for c in names}
    return {
        "shopper": pseudonyms.replace(tables["shopper"], columns([*NAMES, "email"])),
        "staff": pseudonyms.replace(tables["staff"], columns(NAMES)),
        "store_doc": pseudonyms.replace(
            tables["store_doc"], {"employees": F.transform("employees", lambda e: pseudonyms.within(e, NAMES))}
        ),
        "sale_doc": pseudonyms.replace(
            tables["sale_doc"],
            {
                "customer": pseudonyms.within(F.col("customer"), [*NAMES, "email"]),
                "employee": pseudonyms.within(F.col("employee"), NAMES),
            },
        ),
    }


def list_people(tables: dict[str, DataFrame]) -> DataFrame:
    """``source, row_id, pos, first_name, last_name, email``: every person in the four tables.

    ``pos`` counts the staff of a store document from 1 and is 0 elsewhere. Entries without any
    name or email are left out.
    """
    none = F.lit(None).cast("string")

    def entries(source: str, table: DataFrame, key: str, prefix: str = "", email: Column = none, pos: Column | None = None) -> DataFrame:
        names = [F.col(prefix + c).alias(c) for c in NAMES]
        position = F.lit(0) if pos is None else pos
        return table.select(F.lit(source).alias("source"), F.col(key).alias("row_id"), position.alias("pos"), *names, email.alias("email"))

    staff = tables["store_doc"].select("doc_ord", F.posexplode("employees").alias("at", "person"))
    sales = tables["sale_doc"]
    people = (
        entries("shopper", tables["shopper"], "customer_id", email=F.col("email"))
        .unionByName(entries("staff", tables["staff"], "employee_id"))
        .unionByName(entries("store_doc", staff, "doc_ord", "person.", pos=F.col("at") + 1))
        .unionByName(entries("sale_customer", sales, "doc_ord", "customer.", email=F.col("customer.email")))
        .unionByName(entries("sale_employee", sales, "doc_ord", "employee."))
    )
    return people.where(F.coalesce(*NAMES, "email").isNotNull())


def pseudonymize_people_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the four tables with pseudonyms to a new folder, and list the people in them.

    The secret key is the session's setting ``spark.comercia.pseudonyms.secret``. Without it a
    new one is drawn, which nobody keeps, so that other runs give other pseudonyms.
    """
    key = spark.conf.get(KEY_SETTING, None)
    pseudonyms = Pseudonyms(spark, key.encode() if key else secrets.token_bytes(32))
    folder = new_run_dir(spark, "pseudonyms")
    for name, table in pseudonymize_tables(read_tables(spark, root, *TABLES), pseudonyms).items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return list_people({name: read_table(spark, folder, name) for name in TABLES})
