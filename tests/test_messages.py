import pytest
from conftest import DATA_ROOT
from oracle import same_rows

from tessera.plans import messages as ms

DIRS = [f"{DATA_ROOT}/sf0.01", f"{DATA_ROOT}/odd"]

CASES = [
    (ms.message_json_extract, ms.MESSAGE_JSON_EXTRACT_CHECK),
    (ms.hashtag_counts, ms.HASHTAG_COUNTS_CHECK),
    (ms.redelivered_messages, ms.REDELIVERED_MESSAGES_CHECK),
    (ms.late_message_counts, ms.LATE_MESSAGE_COUNTS_CHECK),
    (ms.message_lines_matching, ms.MESSAGE_LINES_MATCHING_CHECK),
    (ms.message_lines_starting, ms.MESSAGE_LINES_STARTING_CHECK),
    (ms.message_log_cleaning, ms.MESSAGE_LOG_CLEANING_CHECK),
    (ms.message_sentiment, ms.MESSAGE_SENTIMENT_CHECK),
]


@pytest.mark.parametrize("data_dir", DIRS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data_dir):
    same_rows(job(spark, data_dir), data_dir, sql)



def test_language_guess_mostly_agrees_with_declared(spark, sf001):
    rows = ms.message_language_guess(spark, sf001).collect()
    judged = [r for r in rows if r.guess is not None and r.declared_lang is not None]
    assert judged
    agree = sum(r.guess == r.declared_lang for r in judged) / len(judged)
    assert agree > 0.6
