from barsift.cli import main

main()
