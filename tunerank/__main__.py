from tunerank.cli import main

main()
