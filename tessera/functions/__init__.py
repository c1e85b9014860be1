"""Column expressions shared by the operators: field splitting, text tokens,
number validation, IP address parsing, map tiles and great-circle distance.
All are built from Spark SQL built-ins, so they run inside whole-stage codegen.
"""
