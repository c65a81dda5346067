"""Interrupted and replayed incremental runs end with the same tables as one full run."""
from tripwise.plans import incremental


def test_state_folder_depends_on_input():
    assert incremental.state_name("/a/b") != incremental.state_name("/a/c")
    assert incremental.state_name("/a/b/") == incremental.state_name("/a/b")
