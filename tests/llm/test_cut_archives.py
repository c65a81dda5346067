"""Archives that end early are refused. The records are made up for the tests."""

import gzip

import pyarrow as pa
import pytest

from tripwise.llm.warc import _inflated, _records

RECORDS = [f"WARC/1.1\r\nContent-Length: {n}\r\n\r\n{'x' * n}\r\n\r\n".encode() for n in (5, 0, 300)]


def read(data):
    return list(_records(_inflated(pa.BufferReader(data))))


def test_whole_streams_of_one_and_of_many_members():
    assert read(gzip.compress(b"".join(RECORDS))) == RECORDS
    assert read(b"".join(map(gzip.compress, RECORDS))) == RECORDS
    assert read(b"") == []


def test_streams_cut_anywhere_within_a_member_raise_an_error():
    whole = gzip.compress(b"".join(RECORDS), compresslevel=0)
    between = whole.index(RECORDS[1])  # the first record is complete
    for end in (5, between, len(whole) - 8, len(whole) - 1):
        with pytest.raises(ValueError, match="ends within"):
            read(whole[:end])
    members = b"".join(map(gzip.compress, RECORDS))
    with pytest.raises(ValueError, match="ends within"):
        read(members[:-3])
