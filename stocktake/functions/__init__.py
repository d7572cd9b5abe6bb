"""Column expressions for paths, sizes, timestamps and the text formats used by object stores."""
