"""Tests for package layering and README links."""

import ast
import re
from pathlib import Path

import pytest

import footfall
from footfall.catalog import all_jobs

PACKAGE = Path(footfall.__file__).parent
LAYERS = ["functions", "sources", "operators", "plans", "streaming"]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_from_higher_layers(layer):
    higher_layers = tuple(
        f"footfall.{name}" for name in LAYERS[LAYERS.index(layer) + 1 :]
    )
    for path in (PACKAGE / layer).rglob("*.py"):
        nodes = ast.walk(ast.parse(path.read_text("utf-8")))
        imported_modules = [
            node.module for node in nodes if isinstance(node, ast.ImportFrom)
        ]
        assert not [
            module for module in imported_modules if module.startswith(higher_layers)
        ], path


def test_readme_links_every_job_to_its_module():
    readme = (PACKAGE.parent / "README.md").read_text("utf-8")
    links = dict(re.findall(r"^\| \[`(\w+)`\]\((\S+)\.py\)", readme, re.MULTILINE))
    assert links == {
        name: job.__module__.replace(".", "/") for name, job in all_jobs().items()
    }
