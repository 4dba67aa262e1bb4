"""Feed readers, extract parsing, CSV export and the snapshot store."""

from coverhouse.sources.feeds import Feeds, file_position, trim_column_names
from coverhouse.sources.storage import Warehouse

__all__ = ["Feeds", "file_position", "trim_column_names", "Warehouse"]
