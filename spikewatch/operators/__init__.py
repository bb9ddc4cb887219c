"""DataFrame-to-DataFrame operators. Each accepts batch or streaming input
unless its docstring says otherwise."""
