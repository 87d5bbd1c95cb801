"""Jobs that return one table build the same rows as a whole normalization."""

from __future__ import annotations

import pytest

from comercia.plans import documents
from comercia.sources.tables import read_table
from tests.compare import canon_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_table_equals_that_of_the_whole_route(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    whole = documents.normalize_documents(read_table(spark, root, "store_doc"), read_table(spark, root, "sale_doc"))
    catalog = documents.normalize_catalog(read_table(spark, root, "store_doc"))
    want = {
        documents.distinct_categories_job: whole.category,
        documents.first_seen_products_job: whole.tables()["product"],
        documents.resolve_inventory_job: whole.inventory,
        documents.last_seen_store_lookup_job: catalog.store_lookup,
        documents.last_seen_employee_lookup_job: catalog.employee_lookup,
        documents.resolve_sale_keys_job: whole.sale,
        documents.unresolved_sales_job: whole.unresolved,
        documents.resolve_line_products_job: whole.saleline,
        documents.dropped_lines_job: whole.dropped_lines,
    }
    for job, table in want.items():
        found = job(spark, root)
        assert canon_rows(found.select(table.columns).collect()) == canon_rows(table.collect()), job.__name__
