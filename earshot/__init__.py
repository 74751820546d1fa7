"""Earshot: a warehouse for podcast listening data, built on PySpark."""

from earshot.plans.incremental import incremental_load
from earshot.plans.refresh import full_refresh
from earshot.plans.stages import StageFailed
from earshot.sources.snapshot import Snapshot
from earshot.sources.warehouse import Layers, Warehouse
from earshot.transforms.events import Cleaning

__all__ = [
    "Cleaning",
    "Layers",
    "Snapshot",
    "StageFailed",
    "Warehouse",
    "full_refresh",
    "incremental_load",
]
