"""Registry of plans by name, used by the CLI."""

import inspect

from obsmart.plans import analysis, fetching, loading, quality, reporting, warehouse

PLANS = {
    name: plan
    for module in (warehouse, fetching, loading, quality, reporting, analysis)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
