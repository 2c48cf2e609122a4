"""Tests for erasing the personal data of inactive customers. All names are fictional."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from orderloom.jobs.retention import customer_data_retention
from orderloom.plans.lineage import get_checkpoint_dir
from orderloom.sources.tables import read_table
from tests.support import (
    archive_row,
    to_multiset,
    collect_dicts,
    message_rows,
    payload,
    write_tables,
)

CUTOFF = date(2024, 4, 1)


def test_erases_pii_only_from_expired_rows_of_inactive_customers(spark, tmp_path):
    names = [
        "Paid Since",
        "Still Waiting Jr",
        "Came Back",
        "Long Gone",
        "Oneword",
        " Blank",
        None,
    ]
    orders = [
        archive_row(index, -1, customer_name=name) for index, name in enumerate(names)
    ]
    orders += [
        archive_row(7, 0, customer_name="Came Back"),
        archive_row(8, 0, customer_name=" Blank"),
    ]
    activity_tables = {
        "eur_payments": [{"customer_firstname": "Paid", "customer_lastname": "Since"}],
        "order_messages": message_rows(
            [payload(["order_id"], customer_name="Still Waiting")]
        ),
    }
    data_dir = write_tables(tmp_path / "data", order_archive=orders, **activity_tables)
    result_df = customer_data_retention(spark, data_dir, f"{tmp_path}/kept", CUTOFF)

    erased_df = result_df.where("erased").drop("erased", "order_id")
    assert to_multiset(erased_df) == {
        (id_, None, None, None, "USD", 15.75): 1 for id_ in (3, 4, 5, 6)
    }
    output_df = spark.read.parquet(f"{tmp_path}/kept")
    unchanged_df = read_table(spark, data_dir, "order_archive").where(
        "message_id NOT IN (3, 4, 5, 6)"
    )
    assert to_multiset(output_df.dropna(subset="customer_ip")) == to_multiset(
        unchanged_df
    )
    assert not list(
        Path(urlparse(get_checkpoint_dir(spark)).path).glob("orderloom/temporary-*")
    )

    rerun_dir = write_tables(
        tmp_path / "again", order_archive=collect_dicts(output_df), **activity_tables
    )
    assert to_multiset(
        customer_data_retention(spark, rerun_dir, cutoff=CUTOFF)
    ) == to_multiset(result_df)
