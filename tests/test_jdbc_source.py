"""Options for reading source tables over JDBC; the read itself needs a database."""

from __future__ import annotations

import pytest

from martlet.sources.tables import SourceTables


def test_growing_tables_need_their_own_split():
    own = {"order_detail": {"partitionColumn": "line_id", "lowerBound": "1", "upperBound": "9"}}
    tables = SourceTables(None, "jdbc:none", fmt="jdbc", options={"fetchsize": "100"}, table_options=own)
    assert tables.options_for("country_region") == {"fetchsize": "100"}
    assert tables.options_for("order_detail") == {"fetchsize": "100", **own["order_detail"]}
    with pytest.raises(ValueError, match="order_header"):
        tables.options_for("order_header")
