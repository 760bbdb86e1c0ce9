"""Tests that decoded files are stored without a redundant raw copy of their valid lines."""

from __future__ import annotations

from cardwarden.plans.ingest import TRANSACTION_FILES, ingest_dated_files
from cardwarden.sources.inbox import read_central_folder
from cardwarden.storage.warehouse import Warehouse
from tests.support import to_multiset


def test_only_rejected_lines_retain_raw_text(spark, tmp_path):
    # The transaction and the truncated line are synthetic test data.
    valid_line = "1;2024-02-28 10:00:00;5;card;PAYMENT;SUCCESS;north"
    truncated_line = "2;2024-02-28 10"
    text = "\n".join([";".join(TRANSACTION_FILES.headings), valid_line, truncated_line])
    (tmp_path / "transactions_28022024.txt").write_text(text)
    with Warehouse(spark).load() as load:
        valid_df = ingest_dated_files(
            load, TRANSACTION_FILES, read_central_folder(spark, str(tmp_path))
        )
        assert to_multiset(valid_df.select("trans_id", "line")) == to_multiset(
            [("1", None)]
        )
    assert to_multiset(
        load.read(TRANSACTION_FILES.quarantine).select("line")
    ) == to_multiset([(truncated_line,)])
