"""A history continued batch by batch equals one built at once from the whole log.

The changes are made up for these tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

from tests.test_history import image, raw, row
from tidemark.plans import warehouse as W
from tidemark.plans.stored_history import Extended, StoredHistory
from tidemark.spec import PRODUCTS

FIRST = [row("c", 1, 10, 1, 1, after=image("A")), row("u", 2, 20, 2, 2, after=image("B")),
         row("u", 3, 30, 3, 3, after=image("B", updated=3)),                      # opens no version
         row("c", 4, 11, 1, 1, after=image("X"), pid=2), row("c", 5, None, None, 1, after=image("N"), pid=3)]


def events(spark, rows):
    return W.events(raw(spark, rows), PRODUCTS)


def begin(spark, tmp_path, rows=FIRST):
    history = StoredHistory(spark, f"{tmp_path}/products", PRODUCTS).create()
    history.extend(events(spark, rows), events(spark, rows))
    return history


def same_as_at_once(spark, history, rows):
    return Counter(history.read().collect()) == Counter(W.dim_products(raw(spark, rows)).collect())


def test_first_batch_is_a_full_build(spark, tmp_path):
    assert same_as_at_once(spark, begin(spark, tmp_path), FIRST)


def test_later_changes_need_no_older_ones(spark, tmp_path):
    history = begin(spark, tmp_path)
    new = [row("u", 6, 40, 4, 4, after=image("B", updated=4)), row("u", 7, 50, 5, 5, after=image("C")),
           row("r", 8, 60, 6, 9, after=image("D", created=0)),                    # starts before its predecessor
           row("d", 9, 61, 7, 9, before=image("X"), pid=2), row(None, 10, None, None, 9, pid=2),
           row("c", 11, 70, 8, 9, after=image("Y"), pid=4)]
    nothing = events(spark, [])                                                   # the log isn't looked at
    assert history.extend(events(spark, new), nothing) == Extended(begun=1, continued=2, versions=6)
    assert same_as_at_once(spark, history, FIRST + new)
    assert history.extend(nothing, nothing) == Extended()
    more = [row("u", 12, 80, 9, 12, after=image("E"))]
    assert history.extend(events(spark, more), nothing).continued == 1
    assert same_as_at_once(spark, history, FIRST + new + more)


def test_changes_without_a_position_stay_last(spark, tmp_path):
    """They are placed again after each batch, and the log isn't looked at."""
    rows, history = FIRST, begin(spark, tmp_path)
    for new in ([row("u", 6, 40, 9, 4, after=image("M"), pid=3)],                 # slips in before N
                [row("u", 7, None, 10, 5, after=image("C")), row("u", 8, 50, 11, 6, after=image("D"))],
                [row("u", 9, 60, 12, 7, after=image("E")), row("u", 10, 70, 13, 8, after=image("N"), pid=3)]):
        assert history.extend(events(spark, new), events(spark, [])).redone == 0
        rows = rows + new
        assert same_as_at_once(spark, history, rows)


@pytest.mark.parametrize("late", [
    row("u", 6, 15, 4, 4, after=image("late")),                      # before the last change
    row("u", 6, 31, 2, 4, after=image("same transaction")),          # the last version's transaction goes on
    row("u", 6, 20, 2, 2, after=image("B")),                         # sent again
    row("u", 6, None, 1, 4, after=image("no position")),             # in the first version's transaction
])
def test_late_changes_correct_the_history(spark, tmp_path, late):
    history, rows = begin(spark, tmp_path), FIRST + [late]
    assert history.extend(events(spark, [late]), events(spark, rows)).redone == 1
    assert same_as_at_once(spark, history, rows)
    more = [row("u", 20, 90, 20, 20, after=image("F")), row("u", 21, None, 21, 21, after=image("G"), pid=3)]
    history.extend(events(spark, more), events(spark, rows + more))
    assert same_as_at_once(spark, history, rows + more)


def test_rows_without_an_id_share_one_history(spark, tmp_path):
    rows = [row("c", 1, 10, 1, 1, after=image("A"), pid=None)]
    history = begin(spark, tmp_path, rows)
    more = [row("u", 2, 20, 2, 2, after=image("B"), pid=None)]
    assert history.extend(events(spark, more), events(spark, [])).continued == 1
    assert same_as_at_once(spark, history, rows + more)


def test_reading_before_the_first_batch_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError):
        StoredHistory(spark, f"{tmp_path}/none", PRODUCTS).create().read()
