# Texts made up for the tests: empty, odd white space, repeats, several scripts, one long text.
ODD_TEXTS = [
    None, "", " ", "\n", "one", "a b\tc\x0bd\x0ce\rf\ng", " x y z", "Größe señor 東京 🙂 ok", "a\n\na\n a\na\nb",
    "the quick brown fox jumps over the lazy dog " * 6, "x" * 5000, " ".join(f"w{i % 97}" for i in range(4000)),
    "Tab\there\n\tand  double  spaces   three\n\n\nend ", "#*$%&|<> !!", "A B C D E F G H I\nA B C D E F G H I",
]
