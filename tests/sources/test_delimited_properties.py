"""Property-based tests that text from Python's CSV writer round-trips through file scans and line-level parsing."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.parsing import field_count
from tallyhouse.sources.delimited import SEMICOLON, read_text
from tallyhouse.sources.landing import parse_records, read_lines
from tests.comparing import assert_rows
from tests.extracts import write_delimited

characters = st.sampled_from(' \t";,\\#\0') | st.characters(
    codec="utf-8", exclude_characters="\r\n"
)
records = st.lists(
    st.tuples(*[st.text(characters, max_size=6)] * 3), min_size=100, max_size=100
)

few_large_examples = settings(
    max_examples=4,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@few_large_examples
@given(records)
def test_arbitrary_text_round_trips_through_delimited_file(
    spark, tmp_path_factory, rows
):
    path = write_delimited(
        tmp_path_factory.mktemp("any text") / "file.asc", ["a", "b", "c"], rows, ";"
    )
    expected = [[field or None for field in row] for row in rows]
    assert_rows(read_text(spark, path, SEMICOLON), expected)

    lines_df = read_lines(spark, path, "transactions")
    assert_rows(
        parse_records(lines_df, ["a", "b", "c"], SEMICOLON).drop("file_name"), expected
    )
    assert_rows(lines_df.select(field_count("raw_line", ";")).distinct(), [(3,)])
