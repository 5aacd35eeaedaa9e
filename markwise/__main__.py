from markwise.cli import main

main()
