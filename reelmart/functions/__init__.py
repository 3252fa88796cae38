"""Column expressions that parse feed text into typed values.

All of them run in the JVM and never raise on invalid input, with or without ANSI mode.
"""
