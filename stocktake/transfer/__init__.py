"""File I/O that runs on executors: scanning folders and transferring data between them."""
