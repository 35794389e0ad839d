"""Fault injection to simulate a job crashing at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from chargelens.storage.files import Folder


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_before_write(number: int) -> Iterator[None]:
    """Allow `number` commit or marker writes, then raise `SimulatedCrash` on every later one."""
    original_create_text = Folder.create_text
    write_counter = count()

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if next(write_counter) >= number:
            raise SimulatedCrash("planted stop")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_crash):
        yield
