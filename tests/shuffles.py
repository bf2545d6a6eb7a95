"""Helpers for inspecting physical plans and shuffle metrics. AQE must be disabled because it hides plan nodes."""


def find_executed_plan_nodes(df, node_name: str) -> list:
    """Execute the DataFrame and return the physical plan nodes with the given name."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    matches, stack = [], [execution.executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == node_name:
            matches.append(node)
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return matches


def sum_shuffle_metric(df, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the DataFrame and return the sum of a metric across all its shuffle exchanges."""
    return sum(
        node.metrics().apply(metric).value()
        for node in find_executed_plan_nodes(df, "Exchange")
    )
