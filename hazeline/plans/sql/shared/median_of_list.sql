-- The median of the sorted list `v`, as an expression.
((v[(len(v) + 1) // 2] + v[len(v) // 2 + 1]) / 2)
