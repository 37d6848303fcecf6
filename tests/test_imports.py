"""Every module of the library imports on its own."""

from __future__ import annotations

import importlib
import pkgutil

import loadcurve


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(loadcurve.__path__, "loadcurve.")]
    assert len(names) > 20
    for name in names:
        importlib.import_module(name)
