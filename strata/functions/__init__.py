"""Column expressions shared by the pipelines (all JVM-side built-ins).

Modules: ``parsing`` (tolerant date and time parsers), ``numeric`` (exact
decimal sums and half-away-from-zero rounding), ``credit`` (prorated service
credit) and ``text`` (the default hashing text encoder).
"""
