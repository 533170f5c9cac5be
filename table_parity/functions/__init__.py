"""Spark SQL expression builders for ``selectExpr`` and ``functions.expr``. All expressions run in the JVM.

Each helper takes and returns SQL strings. This keeps the arithmetic readable and builds a plan in a
few JVM calls, where the equivalent ``Column`` operators would need thousands. Arguments are column
names or the output of other helpers; data values are never interpolated.
"""
