"""Jobs that archive report files and read the archive back."""
