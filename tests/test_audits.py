import pytest

from cartcast.audits import histories, integrity, sql
from tests.comparing import assert_matches_sql
from tests.made_up import make_order_lines, make_order_row, write_tables
from tests.sessions import to_sorted_tuples

JOBS = {
    integrity.integrity_audit: sql.INTEGRITY_FINDINGS,
    histories.order_sequence_audit: sql.SEQUENCE_VIOLATIONS,
    histories.reordered_flag_audit: sql.INVALID_REORDER_FLAGS,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of(job, data_dir), data_dir, JOBS[job])


def test_every_integrity_rule_detects_violations_in_dirty_data(spark, messy_dir):
    findings = integrity.integrity_audit(spark, messy_dir).collect()
    assert len(findings) == 12
    assert all(0 < finding.bad_rows < finding.checked_rows for finding in findings)


def test_detects_each_sequence_violation_in_isolation(spark, tmp_path):
    cases = {
        None: [(1, None, "prior"), (2, 1.0, "test")],
        "number_gap": [(1, None, "prior"), (3, 1.0, "test")],
        "repeated_number": [(1, None, "prior"), (1, None, "prior"), (2, 1.0, "test")],
        "missing_days": [(1, None, "prior"), (2, None, "test")],
        "no_prior": [(1, None, "PRIOR"), (2, 1.0, "test")],
        "no_held_out": [(1, None, "prior")],
        "many_held_out": [(1, None, "prior"), (2, 1.0, "train"), (3, 1.0, "test")],
        "held_out_not_last": [(1, None, "train"), (2, 1.0, "prior")],
    }
    orders = [
        make_order_row(10 * user_id + i, user_id, *fields)
        for user_id, history in enumerate(cases.values())
        for i, fields in enumerate(history)
    ]
    actual = histories.order_sequence_audit(
        spark, write_tables(tmp_path, user_orders=orders)
    )
    expected = [
        (user_id, violation, len(cases[violation]))
        for user_id, violation in enumerate(cases)
        if violation
    ]
    assert to_sorted_tuples(actual) == expected


def test_reordered_flag_audit_does_not_treat_tied_order_numbers_as_earlier(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        user_orders=[
            make_order_row(1, 7, 1),
            make_order_row(2, 7, 1),
            make_order_row(3, 7, 2, 1.0, "train"),
        ],
        order_products_prior=[
            *make_order_lines(1, 50),
            *make_order_lines(2, 50, 50, reordered=[50]),
        ],
        order_products_train=make_order_lines(3, 50, 60),
    )
    assert to_sorted_tuples(histories.reordered_flag_audit(spark, input_dir)) == [
        ("prior", 2, 50, 7, 1, 0, 2),
        ("train", 3, 50, 7, 2, 1, 1),
    ]
