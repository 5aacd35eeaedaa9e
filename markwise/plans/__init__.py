"""Composes the operators into an analysis DAG in which shared results are computed once."""
