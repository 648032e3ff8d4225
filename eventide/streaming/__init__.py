"""Running streaming jobs over what has landed, and what passes between their micro-batches."""
