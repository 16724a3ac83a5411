"""A sender that simulates failures. It is pickled by value so that workers do not need to import the tests."""

import sys
from pathlib import Path

from pyspark import cloudpickle

from tripwright.sinks.senders import DeliveryKey, FolderSender

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnreliableSender(FolderSender):
    """Sender that fails the first delivery attempt for each document and all attempts for bus IDs in `down_for`."""

    def __init__(self, folder: Path, down_for: tuple[str, ...] = ()):
        super().__init__(str(folder))
        self.down_for = down_for

    def __call__(self, key: DeliveryKey, document: str) -> None:
        attempt_marker = Path(self.folder, f".tried-{key.token()}")
        if key.bus_id in self.down_for or not attempt_marker.exists():
            attempt_marker.touch()
            raise ConnectionError("the service is not answering")
        super().__call__(key, document)
