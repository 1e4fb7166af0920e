from eddy.plans.text import word_counts
from eddy.sources.tables import read_text_lines
from eddy.operators.tokenize import count_by, explode_words


def test_text_files_read_as_lines_feed_the_word_count(spark, tmp_path):
    path = tmp_path / "doc.txt"
    # Made-up prose for the test.
    path.write_text("To be, or not to be\n\nthat is the question\n", encoding="utf-8")
    lines = read_text_lines(spark, str(path))
    assert lines.count() == 3
    counts = {r["word"]: r["cnt"] for r in count_by(explode_words(lines, "line"), ["word"]).collect()}
    assert counts == {"to": 2, "be": 2, "or": 1, "not": 1, "that": 1, "is": 1, "the": 1, "question": 1}
    assert callable(word_counts)
