"""Physical plan text of a DataFrame, for checking its shape."""


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
