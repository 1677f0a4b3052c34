"""Registry of built-in queries by name, collected from the public functions of the query modules."""

from inspect import getmembers, isfunction

from modelmill.plans import (
    generation,
    ingest,
    instructions,
    model_quality,
    ratings,
    recommender,
    spells,
)

QUERIES = {
    name: function
    for module in (
        ingest,
        ratings,
        recommender,
        instructions,
        generation,
        spells,
        model_quality,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
