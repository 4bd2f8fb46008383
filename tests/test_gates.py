"""Tests for the data that quality gates load or quarantine, beyond the reports they return."""

from contractlake.plans import intake
from contractlake.plans.layers import write_silver
from tests.samples import (
    WEATHER_HEADER,
    YIELD_HEADER,
    make_df,
    collect_rows,
    make_upload,
    collect_values,
)


def test_whole_files_are_loaded_or_quarantined_idempotently(lake):
    partially_invalid_csv = (
        f"{WEATHER_HEADER}\n2024-03-01,A,30,15,0,60\n2024-03-02,A,30,15,0,160"
    )
    uploads = [
        make_upload(1, "weather", f"{WEATHER_HEADER}\n2024-03-01,B,30,15,0,60"),
        make_upload(2, "yield", f"{YIELD_HEADER}\n2024,C,soja,3000,10,2024-03-15"),
        make_upload(3, "weather", partially_invalid_csv),
        make_upload(4, None, None),
    ]
    for _ in range(2):
        report_df = intake.validate_and_load_uploads(lake, make_df(uploads))
    assert collect_values(report_df.filter("verdict = 'accepted'"), "file_id") == [1, 2]
    assert collect_rows(
        intake.uploads_table(lake, "weather").read(), "file_id", "lote"
    ) == [(1, "B")]
    assert collect_rows(
        intake.uploads_table(lake, "yield").read(), "file_id", "lote"
    ) == [(2, "C")]
    assert collect_rows(
        intake.rejected_files_table(lake).read(), "file_id", "content", "verdict"
    ) == [
        (3, partially_invalid_csv, "invalid_records"),
        (4, None, "unknown_dataset"),
    ]
