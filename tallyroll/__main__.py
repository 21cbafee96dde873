from tallyroll.cli import main

main()
