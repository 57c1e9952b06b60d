"""Jobs that turn raw text, pages, vectors and conversations into training data."""
