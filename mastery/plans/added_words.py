"""Credit past attempts to words that joined the word dimension later.

Attempts on a headword without a word count for no word. When editors add the
word, an incremental run from the progress mark never sees those attempts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mastery.plans.lanes import (
    SYNONYM, RunStamp, lane_groups, merge_groups, merge_lessons, vocabulary_headwords)
from mastery.sources.store import SnapshotStore


def credit_added_words(store: SnapshotStore, stamp: RunStamp, added: DataFrame) -> None:
    """Merge all attempts on the words in ``added`` (``word_id``) and renew weak-word lists.

    Rows of other words stay as stored. The running state of incremental runs is
    kept per headword, so later refreshes count the credited attempts too.
    """
    headwords = vocabulary_headwords(store)
    groups = lane_groups(store, SYNONYM, headwords=headwords)
    merge_groups(store, SYNONYM, groups.join(added.select("word_id"), "word_id", "left_semi"), stamp)
    merge_lessons(store, stamp, groups, headwords=headwords)
