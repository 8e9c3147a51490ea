"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(
    owner: type,
    method: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Inject a failure into ``method`` and assert that the enclosed block raises it.

    Only calls whose positional arguments satisfy ``when`` fail. The error is raised just before the
    original method runs, or just after it if ``after`` is true.
    """
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
