"""Fault injection for interrupting a job at a specific point."""

from contextlib import contextmanager

import pytest

from offerlake.sources.filesystem import Folder


@contextmanager
def stopping_before_commit_of(table_name):
    """Inject a failure after the table writes its files but before it commits, and expect the block to raise."""
    original_publish = Folder.publish_text

    def fail_or_publish(folder, name, text, draft):
        if folder.root.endswith(f"/{table_name}"):
            raise InterruptedError("stopped by the test")
        original_publish(folder, name, text, draft)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish_text", fail_or_publish)
        yield
